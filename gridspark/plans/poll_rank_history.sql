-- Poll movement per school within the latest release of each (season, week, division).
WITH cur AS (
  SELECT * FROM rankings
  QUALIFY row_number() OVER (PARTITION BY season, week, division ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT season, division, p.poll, r.school, week, min(r.rank) AS rank
  FROM cur, unnest(cur.polls) AS u(p), unnest(p.ranks) AS v(r)
  GROUP BY season, division, p.poll, r.school, week
)
SELECT c.season, c.division, c.poll, c.school, c.week, c.rank, p.rank AS prev_rank,
  p.rank - c.rank AS rank_change,
  count(*) OVER (PARTITION BY c.season, c.division, c.poll, c.school ORDER BY c.week
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weeks_ranked
FROM e c
LEFT JOIN e p ON p.season = c.season AND p.division = c.division AND p.poll = c.poll
  AND p.school = c.school AND p.week = c.week - 1
