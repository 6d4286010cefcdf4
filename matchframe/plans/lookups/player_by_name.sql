SELECT lookup_id, row_no, player_id, {PLAYER_NAME: #}, game_id, game_date, {FEATURES: #}
FROM asked_names
JOIN typed_box USING (player_first_name, player_last_name)
