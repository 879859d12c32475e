-- Current team box scores: per id, the landing with the latest fetched_at.
SELECT * FROM team_stats
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
