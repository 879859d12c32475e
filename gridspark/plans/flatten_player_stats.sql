-- One row per teams[].categories[].types[].athletes[] element, prefixed meta fields, filled.
SELECT coalesce(a.id, '0') AS id, coalesce(a.name, '0') AS name, coalesce(a.stat, '0') AS stat,
  g.id AS meta_id, coalesce(t.school, '0') AS meta_teams_school,
  coalesce(t.conference, '0') AS meta_teams_conference, coalesce(t.homeAway, '0') AS meta_teams_homeAway,
  coalesce(t.points, 0) AS meta_teams_points, coalesce(c.name, '0') AS meta_teams_categories_name,
  coalesce(ty.name, '0') AS meta_teams_categories_types_name, g.season, g.week, g.fetched_at
FROM player_stats g, unnest(g.teams) AS u(t), unnest(t.categories) AS v(c),
  unnest(c.types) AS w(ty), unnest(ty.athletes) AS x(a)
