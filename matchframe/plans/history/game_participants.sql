SELECT game_id, player_id,
       (row_number() OVER (PARTITION BY game_id ORDER BY first_row_no) - 1)::INTEGER AS position,
       first_row_no, team_id, row_count
FROM lineups
