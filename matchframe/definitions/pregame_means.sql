-- Each player's means over their rows strictly before a game, if they have any.
SELECT l.game_id, l.player_id, l.first_row_no, l.team_id,
       count(*) AS history_rows, {AVERAGED: avg(h.#) AS avg_#}
FROM lineups l
JOIN opening_rows g ON g.game_id = l.game_id
JOIN typed_box h ON h.player_id = l.player_id AND h.moment < g.moment
GROUP BY ALL
