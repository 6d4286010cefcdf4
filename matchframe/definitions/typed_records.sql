-- Box-score records with every statistic as a finite number or null.
SELECT * REPLACE ({SCALED: CASE WHEN isfinite(#) THEN # END AS #})
FROM (SELECT * REPLACE (read_number(min) AS min) FROM stat_records)
