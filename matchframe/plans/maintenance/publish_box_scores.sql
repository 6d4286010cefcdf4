SELECT source, year(moment)::INTEGER AS game_year,
       count(*) AS row_count,
       count(DISTINCT game_id) AS game_count,
       count(DISTINCT player_id) AS player_count,
       sum(pts) AS total_pts,
       sum(min) AS total_min
FROM typed_box
GROUP BY ALL
