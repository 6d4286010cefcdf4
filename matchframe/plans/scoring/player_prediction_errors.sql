SELECT player_id, game_season, count(*) AS row_count,
       avg(prediction - pts) AS mean_error, avg(pow(prediction - pts, 2)) AS mse
FROM scored_box
WHERE player_id IS NOT NULL
GROUP BY ALL
