SELECT lookup_id, row_no, player_id, pts AS target, prediction
FROM asked_names
JOIN scored_box USING (player_first_name, player_last_name)
