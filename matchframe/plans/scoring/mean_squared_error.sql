SELECT count(*) AS row_count, avg(pow(prediction - pts, 2)) AS mse, var_pop(pts) AS baseline_mse
FROM scored_box
