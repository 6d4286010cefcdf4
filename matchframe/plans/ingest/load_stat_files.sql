SELECT * FROM box_scores
UNION ALL
SELECT (SELECT coalesce(max(row_no), -1) FROM box_scores) + row_number() OVER (ORDER BY file_name, line_no),
       file_name, {BOX: #}
FROM file_rows
WHERE file_name NOT IN (SELECT source FROM box_scores)
