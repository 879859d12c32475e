-- Recruiting landings as they are, a null points value as 0.0.
SELECT year, week, rank, coalesce(team, '0') AS team, coalesce(points, 0.0) AS points, fetched_at
FROM recruiting_teams
