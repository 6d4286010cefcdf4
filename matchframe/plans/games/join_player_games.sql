SELECT p.id AS id_x, first_name, last_name, p.team_id, g.row_no AS game_row_no, g.id AS id_y, date,
       home_team_score, visitor_team_score, visitor_team_id, team_wins, team_games_played
FROM players p
JOIN local_games g ON g.home_team_id = p.team_id
JOIN teams t ON t.team_id = p.team_id
