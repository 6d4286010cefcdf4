-- Each game's players with history, the matrix of their prior means, and its label.
SELECT game_id, coalesce(player_ids, []) AS player_ids, coalesce(matrix, []) AS matrix, home_win
FROM opening_rows
LEFT JOIN (
  SELECT game_id,
         list(player_id ORDER BY first_row_no) AS player_ids,
         list([{AVERAGED: avg_#}] ORDER BY first_row_no) AS matrix
  FROM pregame_means
  GROUP BY game_id
) USING (game_id)
