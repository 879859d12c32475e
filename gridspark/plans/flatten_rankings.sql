-- One row per polls[].ranks[] element with release fields carried, nulls filled by type.
SELECT coalesce(r.rank, 0) AS rank, coalesce(r.school, '0') AS school,
  coalesce(r.conference, '0') AS conference, coalesce(r.firstPlaceVotes, 0) AS firstPlaceVotes,
  coalesce(r.points, 0) AS points, g.season, g.seasonType, g.week,
  coalesce(p.poll, '0') AS polls_poll, g.division, g.fetched_at
FROM rankings g, unnest(g.polls) AS u(p), unnest(p.ranks) AS v(r)
