-- The last row of each game.
SELECT *,
       status = 'Final' AND home_team_score IS NOT NULL AND visitor_team_score IS NOT NULL
         AS is_finished
FROM games
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
