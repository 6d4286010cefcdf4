WITH marked AS (
  SELECT *,
         {SIDES: EXISTS (FROM teams WHERE team_id = #_team_id) AS #_is_listed},
         max(row_no) OVER (PARTITION BY id) AS last_row_no
  FROM local_games
)
SELECT * FROM (
  SELECT row_no, id, list_filter([
           CASE WHEN id IS NULL THEN 'no_id' END,
           CASE WHEN date IS NULL THEN 'bad_date' END,
           {SIDES: CASE WHEN NOT #_is_listed THEN 'unknown_#' END},
           CASE WHEN status IS DISTINCT FROM 'Final' THEN 'not_final' END,
           CASE WHEN (home_team_score <> visitor_team_score) IS NOT TRUE THEN 'no_winner' END,
           CASE WHEN id IS NOT NULL AND row_no < last_row_no THEN 'superseded' END
         ], lambda reason: reason IS NOT NULL) AS reasons
  FROM marked
)
WHERE len(reasons) > 0
