SELECT lookup_id, row_no,
       row_number() OVER (PARTITION BY lookup_id ORDER BY row_no) - 1 AS position,
       b.* EXCLUDE (row_no, source) REPLACE (
         {SCALED: CASE WHEN typeof(#) = 'VARCHAR' OR isfinite(TRY_CAST(# AS DOUBLE)) THEN # END AS #})
FROM lookups l
JOIN box_scores b ON b.game_id = l.game_id
WHERE kind = 'game'
