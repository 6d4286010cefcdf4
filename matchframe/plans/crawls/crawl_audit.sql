SELECT feed, crawl_id,
       count(*) AS responses,
       count(records) AS good_responses,
       count(*) FILTER (records IS NULL AND http_status = 429) AS rate_limited,
       count(*) FILTER (records IS NULL AND http_status IS DISTINCT FROM 429) AS failed,
       count(DISTINCT page) FILTER (records IS NOT NULL) AS good_pages,
       coalesce(sum(len(records)), 0)::BIGINT AS records,
       (SELECT count(DISTINCT record ->> 'id') FROM feed_records f
        WHERE f.feed = r.feed AND f.crawl_id = r.crawl_id) AS distinct_ids,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at
FROM responses r
GROUP BY feed, crawl_id
