WITH lines AS (
  FROM typed_box
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
), summed AS (
  SELECT id AS game_id, home_team_score, visitor_team_score,
         {SIDES: (SELECT sum(pts) FROM lines
                  WHERE lines.game_id = g.id AND team_id = g.#_team_id) AS #_points}
  FROM current_games g
  WHERE is_finished
)
SELECT *,
       CASE WHEN home_points + visitor_points IS NULL THEN 'no_lines'
            WHEN home_points = home_team_score AND visitor_points = visitor_team_score THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM summed
