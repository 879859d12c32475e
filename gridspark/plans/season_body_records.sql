-- Typed records from the latest good 'records' body of each request; records without an integer
-- year or a text team are left out.
WITH a AS (
  SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') END, false) AS good
  FROM api_responses WHERE endpoint = 'records'
), landed AS (
  SELECT response_id, conference AS request_conference, body FROM a WHERE good
  QUALIFY row_number() OVER (PARTITION BY endpoint, season, conference ORDER BY requested_at DESC, response_id DESC) = 1
), recs AS (
  SELECT response_id, request_conference, unnest(CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[]) ELSE [CAST(body AS JSON)] END) AS r
  FROM landed
)
SELECT response_id, request_conference,
  CAST(json_extract(r, '$.year') AS BIGINT) AS year,
  coalesce(CAST(json_extract(r, '$.teamId') AS BIGINT), 0) AS teamid,
  json_extract_string(r, '$.team') AS team,
  json_extract_string(r, '$.conference') AS conference,
  json_extract_string(r, '$.division') AS division,
  coalesce(CAST(json_extract(r, '$.expectedWins') AS DOUBLE), 0) AS expectedwins,
  coalesce(CAST(json_extract(r, '$.total.games') AS BIGINT), 0) AS total_games,
  coalesce(CAST(json_extract(r, '$.total.wins') AS BIGINT), 0) AS total_wins,
  coalesce(CAST(json_extract(r, '$.total.losses') AS BIGINT), 0) AS total_losses,
  coalesce(CAST(json_extract(r, '$.total.ties') AS BIGINT), 0) AS total_ties,
  coalesce(CAST(json_extract(r, '$.conferenceGames.games') AS BIGINT), 0) AS conferencegames_games,
  coalesce(CAST(json_extract(r, '$.conferenceGames.wins') AS BIGINT), 0) AS conferencegames_wins,
  coalesce(CAST(json_extract(r, '$.conferenceGames.losses') AS BIGINT), 0) AS conferencegames_losses,
  coalesce(CAST(json_extract(r, '$.conferenceGames.ties') AS BIGINT), 0) AS conferencegames_ties,
  coalesce(CAST(json_extract(r, '$.homeGames.games') AS BIGINT), 0) AS homegames_games,
  coalesce(CAST(json_extract(r, '$.homeGames.wins') AS BIGINT), 0) AS homegames_wins,
  coalesce(CAST(json_extract(r, '$.homeGames.losses') AS BIGINT), 0) AS homegames_losses,
  coalesce(CAST(json_extract(r, '$.homeGames.ties') AS BIGINT), 0) AS homegames_ties,
  coalesce(CAST(json_extract(r, '$.awayGames.games') AS BIGINT), 0) AS awaygames_games,
  coalesce(CAST(json_extract(r, '$.awayGames.wins') AS BIGINT), 0) AS awaygames_wins,
  coalesce(CAST(json_extract(r, '$.awayGames.losses') AS BIGINT), 0) AS awaygames_losses,
  coalesce(CAST(json_extract(r, '$.awayGames.ties') AS BIGINT), 0) AS awaygames_ties
FROM recs
WHERE json_type(r, '$.year') IN ('BIGINT', 'UBIGINT') AND json_type(r, '$.team') = 'VARCHAR'
