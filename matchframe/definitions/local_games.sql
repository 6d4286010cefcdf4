-- Games dated by wall time, with 1 as the outcome of a home win.
SELECT * REPLACE (read_wall_time(date) AS date),
       CASE WHEN home_team_score > visitor_team_score THEN 1 ELSE 0 END AS outcome
FROM games
