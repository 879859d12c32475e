-- Home and away rows of each current regular-season game, with a win flag.
WITH cur AS (
  SELECT * FROM games
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), sides AS (
  SELECT season AS year, week, id AS game_id, home_team AS team,
         home_points AS points, away_points AS opponent_points
  FROM cur WHERE season_type = 'regular'
  UNION ALL
  SELECT season, week, id, away_team, away_points, home_points
  FROM cur WHERE season_type = 'regular'
)
SELECT year, week, game_id, team, points, opponent_points,
       CAST(CASE WHEN points IS NULL OR opponent_points IS NULL THEN NULL
                 WHEN points > opponent_points THEN 1 ELSE 0 END AS BIGINT) AS win
FROM sides
