-- Team-seasons with a record the next season, labelled 1 when next season's wins are higher.
SELECT a.team, a.year, a.total.wins AS wins, b.total.wins AS next_wins,
  CAST(CASE WHEN b.total.wins > a.total.wins THEN 1 ELSE 0 END AS BIGINT) AS improvement
FROM records a JOIN records b ON a.team = b.team AND b.year = a.year + 1
