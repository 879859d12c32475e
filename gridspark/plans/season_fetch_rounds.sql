-- Calls go on until the first good attempt; without one, all attempts are used.
WITH attempts AS (
  SELECT *,
    status = 200 AND json_valid(body) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) IN ('ARRAY', 'OBJECT'), false) AS good,
    row_number() OVER (PARTITION BY endpoint, season, conference ORDER BY requested_at, response_id) AS call
  FROM api_responses
), used AS (
  SELECT *, min(call) FILTER (good) OVER (PARTITION BY endpoint, season, conference) AS first_good FROM attempts
)
SELECT endpoint, season, conference,
  '/' || replace(endpoint, '_', '/') || '?year=' || season || coalesce('&conference=' || url_encode(conference), '') AS url_path,
  count(*) AS calls, arg_max(status, call) AS last_status, max(response_id) FILTER (good) AS response_id
FROM used
WHERE first_good IS NULL OR call <= first_good
GROUP BY endpoint, season, conference
