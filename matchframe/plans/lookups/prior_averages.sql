SELECT lookup_id, player_id, game_id,
       (row_number() OVER (PARTITION BY lookup_id ORDER BY first_row_no) - 1)::INTEGER AS position,
       history_rows, {AVERAGED: avg_#}
FROM lookups
JOIN pregame_means USING (game_id)
WHERE kind = 'game'
