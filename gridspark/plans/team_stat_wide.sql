-- Per game and school of the latest landing: summed numeric value of each stat category.
WITH cur AS (
  SELECT * FROM team_stats
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT id, season, week, t.school, t.stats FROM cur, unnest(cur.teams) AS u(t)
), s AS (
  SELECT id, season, week, school, x.s.category AS category,
    CASE WHEN regexp_full_match(trim(x.s.stat), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(x.s.stat) AS DOUBLE) ELSE 0.0 END AS v
  FROM e LEFT JOIN LATERAL (SELECT unnest(e.stats) AS s) AS x ON true
), per AS (
  SELECT id, season, week, school, category, sum(coalesce(v, 0.0)) AS v FROM s GROUP BY ALL
)
SELECT id, season, week, school,
  coalesce(map_from_entries(list(struct_pack(key := category, value := v) ORDER BY category)
    FILTER (WHERE category IS NOT NULL)), MAP {}) AS categories
FROM per GROUP BY id, season, week, school
