SELECT player_id, team_id, row_no AS game_row_no, {FEATURES: #},
       home_team_score, visitor_team_score, pts AS target
FROM (SELECT player_id, team_id, {FEATURES: avg(#) AS #} FROM typed_box GROUP BY ALL)
JOIN teams USING (team_id)
JOIN games ON home_team_id = team_id
WHERE player_id IS NOT NULL
