-- Current games: per id, the landing with the latest fetched_at.
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
  FROM games
)
WHERE rn = 1
