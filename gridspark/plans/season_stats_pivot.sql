-- Per (team, season): each statName mapped to the sum of its values read as numbers (junk as 0).
WITH r AS (
  SELECT team, season, statName,
    CASE WHEN regexp_full_match(trim(statValue), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(statValue) AS DOUBLE) ELSE 0.0 END AS v
  FROM stats_season
), per AS (
  SELECT team, season, statName, sum(coalesce(v, 0.0)) AS v FROM r GROUP BY team, season, statName
)
SELECT team, season, map_from_entries(list(struct_pack(key := statName, value := v) ORDER BY statName)) AS stats
FROM per GROUP BY team, season
