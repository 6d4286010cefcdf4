WITH headers AS (
  SELECT file_name, generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS column_name
  FROM file_lines
  WHERE line_no = 1
)
SELECT file_name, position::INTEGER AS position, column_name,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN count(field) = count(TRY_CAST(field AS BIGINT))
                                FILTER (field SIMILAR TO ' *[+-]?[0-9]+ *') THEN 'bigint'
            WHEN count(field) = count(read_number(field)) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS filled,
       count(line_no) - count(field) AS empty
FROM headers
LEFT JOIN file_fields USING (file_name, position)
GROUP BY file_name, position, column_name
