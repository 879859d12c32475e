-- Per statName: rows, nulls, junk (non-numeric) values, numeric values and repeated team-seasons.
WITH per AS (
  SELECT statName, team, season, count(*) AS n,
    count(*) FILTER (WHERE statValue IS NULL) AS nulls,
    count(*) FILTER (WHERE statValue IS NOT NULL AND NOT regexp_full_match(trim(statValue), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')) AS junk
  FROM stats_season GROUP BY statName, team, season
)
SELECT statName, CAST(sum(n) AS BIGINT) AS "rows", CAST(sum(nulls) AS BIGINT) AS null_values,
  CAST(sum(junk) AS BIGINT) AS junk_values, CAST(sum(n) - sum(nulls) - sum(junk) AS BIGINT) AS numeric_values,
  count(*) FILTER (WHERE n > 1) AS repeated_team_seasons
FROM per GROUP BY statName
