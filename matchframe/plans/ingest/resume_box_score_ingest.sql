WITH failures AS (
  SELECT crawl_id, min(fetch_id) AS first_failure
  FROM responses
  WHERE feed = 'stats' AND records IS NULL AND http_status IS DISTINCT FROM 429
  GROUP BY crawl_id
)
SELECT crawl_id, page, pos, CASE WHEN fetch_id > first_failure THEN 2 ELSE 1 END AS run, {BOX: #}
FROM stat_records
LEFT JOIN failures USING (crawl_id)
WHERE fetch_id IN (SELECT min(fetch_id) FROM responses
                   WHERE feed = 'stats' AND records IS NOT NULL GROUP BY crawl_id, page)
