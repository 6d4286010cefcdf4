SELECT row_no, date,
       make_date(year(date + INTERVAL 6 MONTH), 4, 15) AS season_end,
       CASE WHEN month(date) BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS is_playoff,
       floor(epoch(season_end::TIMESTAMP - date) / 86400)::BIGINT AS days_remaining,
       greatest(0, 1 - days_remaining / 365) AS late_season_weight
FROM local_games
WHERE date IS NOT NULL
