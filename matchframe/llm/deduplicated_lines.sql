WITH lines AS (
    SELECT doc_id, line_no, line, list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        row_number() OVER (ORDER BY doc_id, line_no) AS place
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER - 1 AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), members AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), alike AS (
    SELECT later.place
    FROM members AS later JOIN members AS earlier USING (word)
    WHERE earlier.place < later.place AND 5 * least(earlier.size, later.size) >= 4 * greatest(earlier.size, later.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
    count(*) AS n_lines,
    count(*) FILTER (goes) AS n_removed,
    coalesce(list(line_no ORDER BY line_no) FILTER (goes), []) AS removed_lines
FROM (SELECT *, place IN (SELECT place FROM alike) AS goes FROM lines)
GROUP BY doc_id
