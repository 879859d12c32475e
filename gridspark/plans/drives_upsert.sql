-- One row per distinct drive id (rows sharing an id are identical).
SELECT DISTINCT id, game_id, season, week, offense, offense_conference, defense, defense_conference,
  drive_number, scoring, start_period, start_yardline, end_period, end_yardline, plays, yards,
  drive_result, is_home_offense, start_offense_score, start_defense_score, end_offense_score,
  end_defense_score, start_time, end_time, elapsed
FROM drives
