SELECT player_id, count(*) AS row_count, max(read_instant(game_date)) AS last_game_time,
       {AVERAGED: avg(#) AS avg_#}
FROM typed_records
WHERE player_id IS NOT NULL
GROUP BY player_id
