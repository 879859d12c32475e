-- Season requests with attempts but no good attempt, with the last attempt's status and time.
WITH a AS (
  SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') END, false) AS good
  FROM api_responses
), last AS (
  SELECT endpoint, season, conference, status, requested_at FROM a
  QUALIFY row_number() OVER (PARTITION BY endpoint, season, conference ORDER BY requested_at DESC, response_id DESC) = 1
), per AS (
  SELECT endpoint, season, conference, count(*) AS attempts, bool_or(good) AS any_good
  FROM a GROUP BY endpoint, season, conference
)
SELECT p.endpoint, p.season, p.conference, p.attempts, l.status AS last_status, l.requested_at AS last_requested_at
FROM per p JOIN last l ON l.endpoint = p.endpoint AND l.season = p.season AND l.conference IS NOT DISTINCT FROM p.conference
WHERE NOT p.any_good
