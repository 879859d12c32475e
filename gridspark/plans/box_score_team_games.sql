-- Team-game rows from each game's latest box-score landing.
WITH cur AS (
  SELECT * FROM team_stats
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT id, season, week, t.school AS team, coalesce(t.points, 0) AS p
  FROM cur, unnest(cur.teams) AS u(t)
), per AS (
  SELECT id, season, week, team, sum(p) AS points FROM e GROUP BY id, season, week, team
), tot AS (
  SELECT id, sum(p) AS total FROM e GROUP BY id
)
SELECT season, week, id AS game_id, team, CAST(points AS BIGINT) AS points,
  CAST(total - points AS BIGINT) AS opponent_points,
  CAST(CASE WHEN points > total - points THEN 1 ELSE 0 END AS BIGINT) AS win
FROM per JOIN tot USING (id)
