-- Attempts, failures, requests, landed requests and landed records per endpoint and season.
WITH a AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') END, false) AS valid,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END END AS n
  FROM api_responses
), good AS (
  SELECT endpoint, season, conference, n FROM a WHERE status = 200 AND valid
  QUALIFY row_number() OVER (PARTITION BY endpoint, season, conference ORDER BY requested_at DESC, response_id DESC) = 1
), req AS (
  SELECT endpoint, season, conference, count(*) AS attempts,
    sum(CASE WHEN status <> 200 THEN 1 ELSE 0 END) AS http_failures,
    sum(CASE WHEN status = 200 AND NOT valid THEN 1 ELSE 0 END) AS invalid_bodies
  FROM a GROUP BY endpoint, season, conference
)
SELECT r.endpoint, r.season, CAST(sum(r.attempts) AS BIGINT) AS attempts,
  CAST(sum(r.http_failures) AS BIGINT) AS http_failures, CAST(sum(r.invalid_bodies) AS BIGINT) AS invalid_bodies,
  count(*) AS requests, count(g.n) AS landed, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS records_landed
FROM req r LEFT JOIN good g ON g.endpoint = r.endpoint AND g.season = r.season
  AND g.conference IS NOT DISTINCT FROM r.conference
GROUP BY r.endpoint, r.season
