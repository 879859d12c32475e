-- Flattened poll entries of the latest landing of each (season, week, division) release.
WITH cur AS (
  SELECT * FROM rankings
  QUALIFY row_number() OVER (PARTITION BY season, week, division ORDER BY fetched_at DESC) = 1
)
SELECT coalesce(r.rank, 0) AS rank, coalesce(r.school, '0') AS school,
  coalesce(r.conference, '0') AS conference, coalesce(r.firstPlaceVotes, 0) AS firstPlaceVotes,
  coalesce(r.points, 0) AS points, g.season, g.seasonType, g.week,
  coalesce(p.poll, '0') AS polls_poll, g.division, g.fetched_at
FROM cur g, unnest(g.polls) AS u(p), unnest(p.ranks) AS v(r)
