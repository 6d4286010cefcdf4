-- Box scores with every statistic as a finite number or null, and the instant of their date.
SELECT * REPLACE ({SCALED: CASE WHEN isfinite(#) THEN # END AS #}),
       read_instant(game_date) AS moment
FROM (SELECT * REPLACE (read_number(min) AS min) FROM box_scores)
