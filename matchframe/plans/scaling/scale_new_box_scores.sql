SELECT * EXCLUDE (game_id, player_id) FROM rescaled_records
