-- Reads team_form_features as a view beside the feeds.
WITH releases AS (
  SELECT season, week, division, arg_max(polls, fetched_at) AS polls FROM rankings GROUP BY ALL
), poll_entries AS (
  SELECT season, week, unnest(poll.ranks) AS entry FROM (SELECT season, week, unnest(polls) AS poll FROM releases)
), ranked AS (
  SELECT season, week, entry.school AS team, min(entry.rank) AS poll_rank FROM poll_entries GROUP BY ALL
), plays AS (
  SELECT season, week, team, gameId, arg_max({'o': offense.ppa, 'd': defense.ppa}, fetched_at) AS ppa FROM advanced_stats GROUP BY ALL
), play_means AS (
  SELECT f.game_id, f.team, avg(p.ppa.o) FILTER (NOT isnan(p.ppa.o)) AS off_ppa, avg(p.ppa.d) FILTER (NOT isnan(p.ppa.d)) AS def_ppa
  FROM team_form_features f JOIN plays p ON p.season = f.year AND p.team = f.team AND p.week < f.week GROUP BY ALL
), once AS (
  SELECT DISTINCT id, season, week, offense, defense, end_offense_score - start_offense_score AS points FROM drives
), by_week AS (
  SELECT season, week, offense AS team, 'o' AS side, sum(points) AS points, count(*) AS n FROM once GROUP BY ALL
  UNION ALL
  SELECT season, week, defense, 'd', sum(points), count(*) FROM once GROUP BY ALL
), drive_means AS (
  SELECT f.game_id, f.team,
    sum(b.points) FILTER (side = 'o') / sum(b.n) FILTER (side = 'o') AS off_points_per_drive,
    sum(b.points) FILTER (side = 'd') / sum(b.n) FILTER (side = 'd') AS def_points_per_drive
  FROM team_form_features f JOIN by_week b ON b.season = f.year AND b.team = f.team AND b.week < f.week GROUP BY ALL
), recruited AS (
  SELECT f.game_id, f.team, arg_max(r.rank, r.week) AS recruiting_rank
  FROM team_form_features f JOIN recruiting_teams r ON r.year = f.year AND r.team = f.team AND r.week < f.week GROUP BY ALL
)
SELECT f.*, ranked.poll_rank, recruited.recruiting_rank, off_ppa, def_ppa, off_points_per_drive, def_points_per_drive
FROM team_form_features f
LEFT JOIN ranked ON ranked.season = f.year AND ranked.week = f.week - 1 AND ranked.team = f.team
LEFT JOIN recruited ON recruited.game_id = f.game_id AND recruited.team = f.team
LEFT JOIN play_means ON play_means.game_id = f.game_id AND play_means.team = f.team
LEFT JOIN drive_means ON drive_means.game_id = f.game_id AND drive_means.team = f.team
