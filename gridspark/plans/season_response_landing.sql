-- Latest good attempt (status 200, array or object JSON root) per (endpoint, season, conference).
WITH a AS (
  SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') END, false) AS good,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END END AS n_records
  FROM api_responses
)
SELECT endpoint, season, conference, response_id, requested_at, CAST(n_records AS BIGINT) AS n_records, body
FROM a WHERE good
QUALIFY row_number() OVER (PARTITION BY endpoint, season, conference ORDER BY requested_at DESC, response_id DESC) = 1
