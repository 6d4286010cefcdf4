SELECT lookup_id, g.*
FROM (SELECT * REPLACE (read_instant(since) AS since) FROM lookups WHERE kind = 'team') l
JOIN (SELECT * REPLACE (read_instant(date) AS date) FROM games) g
  ON g.date >= l.since AND l.team_name IN (g.home_team_full_name, g.visitor_team_full_name)
