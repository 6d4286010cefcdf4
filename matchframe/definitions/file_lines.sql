-- The non-empty lines of the raw CSV files whose quotes close, split into unquoted fields.
SELECT file_name, line_no,
       list_transform(written, lambda f:
         CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
FROM (
  SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
  FROM (SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines FROM stat_files))
)
WHERE line <> ''
  AND array_to_string(written, ',') = line
  AND len(string_split(line, '"')) % 2 = 1
