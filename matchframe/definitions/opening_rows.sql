-- The first row of each game, which gives the game its time, teams and scores.
SELECT *, coalesce(game_home_team_score > game_visitor_team_score, false) AS home_win
FROM typed_box
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_no) = 1
