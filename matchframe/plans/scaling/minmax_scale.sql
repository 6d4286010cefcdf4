SELECT row_no,
       {SCALED: CASE WHEN low_# = high_# THEN 0 ELSE (# - low_#) / (high_# - low_#) END AS #}
FROM typed_box, (SELECT {SCALED: min(#) AS low_#, max(#) AS high_#} FROM typed_box)
