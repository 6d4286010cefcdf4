WITH RECURSIVE members AS (
  SELECT feed, fetch_id, pos, '' AS path, record AS value FROM feed_records
  UNION ALL
  SELECT feed, fetch_id, pos, path || '.' || unnest(json_keys(value)),
         unnest(json_extract(value, '$.*'))
  FROM members
  WHERE json_type(value) = 'OBJECT'
)
SELECT feed, path[2:] AS path,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                             WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS kind,
       count(DISTINCT (fetch_id, pos)) AS records
FROM members
WHERE path <> '' AND json_type(value) NOT IN ('OBJECT', 'NULL')
GROUP BY ALL
