-- One row per teams[].stats[] element, team and game fields carried, nulls filled by type.
SELECT coalesce(s.category, '0') AS category, coalesce(s.stat, '0') AS stat, g.id,
  coalesce(t.schoolId, 0) AS teams_schoolId, coalesce(t.school, '0') AS teams_school,
  coalesce(t.conference, '0') AS teams_conference, coalesce(t.homeAway, '0') AS teams_homeAway,
  coalesce(t.points, 0) AS teams_points, g.season, g.week, g.fetched_at
FROM team_stats g, unnest(g.teams) AS u(t), unnest(t.stats) AS v(s)
