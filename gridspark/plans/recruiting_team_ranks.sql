-- Per (year, team): the latest landing's rank, points and week, and the number of landings.
WITH t AS (
  SELECT year, team, arg_max({'rank': rank, 'points': points, 'week': week}, (fetched_at, week)) AS r,
    count(*) AS landings
  FROM recruiting_teams GROUP BY year, team
)
SELECT year, team, r.rank AS rank, r.points AS points, r.week AS week, landings FROM t
