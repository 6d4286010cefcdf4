-- The distinct players of each game, as of their first row in it.
SELECT game_id, player_id, row_no AS first_row_no, team_id,
       count(*) OVER (PARTITION BY game_id, player_id) AS row_count
FROM box_scores
WHERE game_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY row_no) = 1
