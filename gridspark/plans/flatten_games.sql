-- Flattened games: venue leaves as columns, nulls filled by type (arrays and timestamps kept).
SELECT id, season, week, coalesce(season_type, '0') AS season_type, start_date,
  coalesce(completed, false) AS completed, coalesce(neutral_site, false) AS neutral_site,
  coalesce(conference_game, false) AS conference_game, coalesce(attendance, 0) AS attendance,
  coalesce(venue.id, 0) AS venue_id, coalesce(venue.name, '0') AS venue_name,
  coalesce(venue.size.seats, 0) AS venue_size_seats,
  coalesce(home_id, 0) AS home_id, coalesce(home_team, '0') AS home_team,
  coalesce(home_conference, '0') AS home_conference, coalesce(home_points, 0) AS home_points,
  home_line_scores,
  coalesce(away_id, 0) AS away_id, coalesce(away_team, '0') AS away_team,
  coalesce(away_conference, '0') AS away_conference, coalesce(away_points, 0) AS away_points,
  away_line_scores, coalesce(notes, '0') AS notes, fetched_at
FROM games
