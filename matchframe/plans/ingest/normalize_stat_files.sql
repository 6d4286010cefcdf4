SELECT * EXCLUDE (names) REPLACE ({SCALED: CASE WHEN list_contains(names, '#') THEN coalesce(
         (# - min(#) OVER file) / nullif(max(#) OVER file - min(#) OVER file, 0), 0) END AS #})
FROM (SELECT * REPLACE ({SCALED: coalesce(#, 0) AS #})
      FROM (SELECT * REPLACE (read_number(min) AS min) FROM file_rows))
WINDOW file AS (PARTITION BY file_name)
