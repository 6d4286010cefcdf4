-- One row per record of every good response.
SELECT feed, fetch_id, crawl_id, page, fetched_at,
       CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos,
       unnest(records) AS record
FROM responses
