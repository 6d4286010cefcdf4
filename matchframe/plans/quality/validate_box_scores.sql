SELECT * FROM (
  SELECT row_no, source, id, list_filter([
           CASE WHEN id IS NULL OR game_id IS NULL OR player_id IS NULL THEN 'no_key' END,
           CASE WHEN moment IS NULL THEN 'bad_date' END,
           CASE WHEN pts IS NULL THEN 'no_target' END,
           CASE WHEN game_home_team_score + game_visitor_team_score IS NULL THEN 'no_score' END,
           CASE WHEN least({FEATURES: #}) < 0 OR fgm > fga OR fg3m > fg3a OR ftm > fta
                THEN 'impossible' END,
           CASE WHEN id IS NOT NULL AND row_no > first_row_no THEN 'repeat' END
         ], lambda reason: reason IS NOT NULL) AS reasons
  FROM (SELECT *, min(row_no) OVER (PARTITION BY id) AS first_row_no FROM typed_box)
)
WHERE len(reasons) > 0
