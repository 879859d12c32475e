-- Flattened drives: clock structs as _minutes/_seconds columns, nulls filled by type.
SELECT id, game_id, season, week, coalesce(offense, '0') AS offense,
  coalesce(offense_conference, '0') AS offense_conference, coalesce(defense, '0') AS defense,
  coalesce(defense_conference, '0') AS defense_conference, drive_number,
  coalesce(scoring, false) AS scoring, start_period, start_yardline,
  coalesce(start_time.minutes, 0) AS start_time_minutes, coalesce(start_time.seconds, 0) AS start_time_seconds,
  end_period, end_yardline,
  coalesce(end_time.minutes, 0) AS end_time_minutes, coalesce(end_time.seconds, 0) AS end_time_seconds,
  coalesce(elapsed.minutes, 0) AS elapsed_minutes, coalesce(elapsed.seconds, 0) AS elapsed_seconds,
  plays, yards, coalesce(drive_result, '0') AS drive_result, coalesce(is_home_offense, false) AS is_home_offense,
  start_offense_score, start_defense_score, end_offense_score, end_defense_score
FROM drives
