-- One week (2022, week 8) of form rows joined to every team statistic and athlete statistic of the same game and team,
-- box scores taken from each game's latest landing; null text as '0'.
WITH cur AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), sides AS (
  SELECT season AS year, week, id AS game_id, home_team AS team, home_points AS points, away_points AS opponent_points
  FROM cur WHERE season_type = 'regular'
  UNION ALL
  SELECT season, week, id, away_team, away_points, home_points FROM cur WHERE season_type = 'regular'
), rows AS (
  SELECT *, CASE WHEN points IS NULL OR opponent_points IS NULL THEN NULL WHEN points > opponent_points THEN 1 ELSE 0 END AS win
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
    CAST(coalesce(points, 0) AS BIGINT) AS points, CAST(coalesce(opponent_points, 0) AS BIGINT) AS opponent_points,
    CAST(coalesce(win, 0) AS BIGINT) AS win, coalesce(avg_points_scored, 0.0) AS avg_points_scored,
    coalesce(avg_points_allowed, 0.0) AS avg_points_allowed, CAST(coalesce(cumulative_wins, 0) AS BIGINT) AS cumulative_wins,
    CAST(coalesce(points_last_week, 0) AS BIGINT) AS points_last_week,
    CAST(coalesce(points_2_weeks_ago, 0) AS BIGINT) AS points_2_weeks_ago,
    coalesce(rolling_3wk_points, 0.0) AS rolling_3wk_points, CAST(coalesce(rolling_5wk_wins, 0) AS BIGINT) AS rolling_5wk_wins
  FROM feats
), ts AS (
  SELECT g.id AS game_id, coalesce(t.school, '0') AS team, coalesce(s.category, '0') AS team_category,
    coalesce(s.stat, '0') AS team_stat
  FROM (SELECT * FROM team_stats QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)) g,
    unnest(g.teams) AS u(t), unnest(t.stats) AS v(s)
), ps AS (
  SELECT g.id AS game_id, coalesce(t.school, '0') AS team, coalesce(c.name, '0') AS player_category,
    coalesce(ty.name, '0') AS player_type, coalesce(a.id, '0') AS athlete_id, coalesce(a.name, '0') AS athlete_name,
    coalesce(a.stat, '0') AS athlete_stat
  FROM (SELECT * FROM player_stats QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)) g,
    unnest(g.teams) AS u(t), unnest(t.categories) AS v(c), unnest(c.types) AS w(ty), unnest(ty.athletes) AS x(a)
)
SELECT f.*, ts.team_category, ts.team_stat, ps.player_category, ps.player_type, ps.athlete_id, ps.athlete_name, ps.athlete_stat
FROM form f JOIN ts ON ts.game_id = f.game_id AND ts.team = f.team
JOIN ps ON ps.game_id = f.game_id AND ps.team = f.team
WHERE f.year = 2022 AND f.week = 8
