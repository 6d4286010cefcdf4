SELECT row_no, date, home_team_score, visitor_team_score, home_team_id, visitor_team_id, teams.*
FROM local_games
JOIN teams ON team_id = home_team_id
