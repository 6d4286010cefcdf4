-- One row per field of every sound line, with the header's name for it.
SELECT l.file_name, l.line_no,
       generate_subscripts(l.fields, 1) - 1 AS position,
       replace(unnest(h.fields), '.', '_') AS name,
       nullif(unnest(l.fields), '') AS field
FROM file_lines l
JOIN file_lines h ON h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1 AND len(l.fields) = len(h.fields)
