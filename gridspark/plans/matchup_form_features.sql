-- Both sides' form going into each current regular-season game.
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
), rows AS (
  SELECT *, CASE WHEN points IS NULL OR opponent_points IS NULL THEN NULL
                 WHEN points > opponent_points THEN 1 ELSE 0 END AS win
  FROM sides
), feats AS (
  SELECT *,
    avg(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_points_scored,
    avg(opponent_points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_points_allowed,
    CASE WHEN lag(win) OVER w IS NULL THEN NULL
         ELSE sum(win) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS cumulative_wins,
    lag(points, 1) OVER w AS points_last_week,
    lag(points, 2) OVER w AS points_2_weeks_ago,
    avg(points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3wk_points,
    sum(win) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_5wk_wins
  FROM rows
  WINDOW w AS (PARTITION BY year, team ORDER BY week, game_id)
), form AS (
  SELECT year, week, game_id, team,
    CAST(coalesce(points, 0) AS BIGINT) AS points,
    CAST(coalesce(opponent_points, 0) AS BIGINT) AS opponent_points,
    CAST(coalesce(win, 0) AS BIGINT) AS win,
    coalesce(avg_points_scored, 0.0) AS avg_points_scored,
    coalesce(avg_points_allowed, 0.0) AS avg_points_allowed,
    CAST(coalesce(cumulative_wins, 0) AS BIGINT) AS cumulative_wins,
    CAST(coalesce(points_last_week, 0) AS BIGINT) AS points_last_week,
    CAST(coalesce(points_2_weeks_ago, 0) AS BIGINT) AS points_2_weeks_ago,
    coalesce(rolling_3wk_points, 0.0) AS rolling_3wk_points,
    CAST(coalesce(rolling_5wk_wins, 0) AS BIGINT) AS rolling_5wk_wins
  FROM feats
)
SELECT c.id AS game_id, c.season AS year, c.week, c.home_team, c.away_team, c.home_points, c.away_points,
  h.avg_points_scored AS home_avg_points_scored, h.avg_points_allowed AS home_avg_points_allowed,
  h.cumulative_wins AS home_cumulative_wins, h.points_last_week AS home_points_last_week,
  h.points_2_weeks_ago AS home_points_2_weeks_ago, h.rolling_3wk_points AS home_rolling_3wk_points,
  h.rolling_5wk_wins AS home_rolling_5wk_wins,
  a.avg_points_scored AS away_avg_points_scored, a.avg_points_allowed AS away_avg_points_allowed,
  a.cumulative_wins AS away_cumulative_wins, a.points_last_week AS away_points_last_week,
  a.points_2_weeks_ago AS away_points_2_weeks_ago, a.rolling_3wk_points AS away_rolling_3wk_points,
  a.rolling_5wk_wins AS away_rolling_5wk_wins
FROM cur c
LEFT JOIN form h ON h.game_id = c.id AND h.team = c.home_team
LEFT JOIN form a ON a.game_id = c.id AND a.team = c.away_team
WHERE c.season_type = 'regular'
