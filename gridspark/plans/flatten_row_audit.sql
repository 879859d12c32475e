-- Records read and rows flattened per weekly dataset and (season, week).
WITH per AS (
  SELECT 'games' AS dataset, season, week, 1 AS n FROM games
  UNION ALL
  SELECT 'team_stats', season, week,
    coalesce(list_sum(list_transform(teams, lambda t: coalesce(len(t.stats), 0))), 0) FROM team_stats
  UNION ALL
  SELECT 'player_stats', season, week,
    coalesce(list_sum(list_transform(teams, lambda t: coalesce(list_sum(list_transform(t.categories,
      lambda c: coalesce(list_sum(list_transform(c.types, lambda ty: coalesce(len(ty.athletes), 0))), 0))), 0))), 0)
  FROM player_stats
  UNION ALL
  SELECT 'rankings', season, week,
    coalesce(list_sum(list_transform(polls, lambda p: coalesce(len(p.ranks), 0))), 0) FROM rankings
  UNION ALL
  SELECT 'drives', season, week, 1 FROM drives
  UNION ALL
  SELECT 'recruiting_teams', year, week, 1 FROM recruiting_teams
)
SELECT dataset, season, week, count(*) AS records_read, CAST(sum(n) AS BIGINT) AS rows_flattened,
  CAST(sum(n) AS BIGINT) AS rows_cleaned
FROM per GROUP BY dataset, season, week
