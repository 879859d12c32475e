-- Weekly archive requests (2022-2023, weeks 1-15) with nothing landed for their dataset, year and week.
WITH ds(dataset, endpoint) AS (
  VALUES ('games', 'games'), ('team_stats', 'games/teams'), ('player_stats', 'games/players'),
    ('rankings', 'rankings'), ('advanced_stats', 'stats/game/advanced'), ('drives', 'drives'),
    ('recruiting_teams', 'recruiting/teams')
), grid AS (
  SELECT dataset, endpoint, CAST(y AS BIGINT) AS year, CAST(w AS BIGINT) AS week
  FROM ds, (VALUES (2022), (2023)) AS yy(y), range(1, 16) AS ww(w)
), landed AS (
  SELECT DISTINCT 'games' AS dataset, season AS year, week FROM games
  UNION SELECT DISTINCT 'team_stats', season, week FROM team_stats
  UNION SELECT DISTINCT 'player_stats', season, week FROM player_stats
  UNION SELECT DISTINCT 'rankings', season, week FROM rankings
  UNION SELECT DISTINCT 'drives', season, week FROM drives
  UNION SELECT DISTINCT 'recruiting_teams', year, week FROM recruiting_teams
)
SELECT dataset, endpoint, year, week,
  'https://api.collegefootballdata.com/' || endpoint || '?year=' || year || '&week=' || week || '&seasonType=regular' AS url,
  'raw/' || dataset || '/' || year || '/week_' || week || '.json' AS storage_key,
  'fetch_' || replace(endpoint, '/', '_') || '_' || year || '_week_' || week AS task_id
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.dataset = g.dataset AND l.year = g.year AND l.week = g.week)
