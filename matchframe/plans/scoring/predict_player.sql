SELECT lookup_id, row_no, player_id, prediction
FROM asked_names
JOIN scored_box USING (player_first_name, player_last_name)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY row_no) = 1
