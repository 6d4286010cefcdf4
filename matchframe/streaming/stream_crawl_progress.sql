SELECT crawl_id, c.total_pages,
       count(DISTINCT page) FILTER (records IS NOT NULL) AS good_pages,
       count(*) FILTER (http_status = 429) AS rate_limited,
       next_page,
       coalesce(next_page >= c.total_pages, false) AS complete
FROM responses
JOIN crawl_totals c USING (feed, crawl_id)
WHERE feed = 'stats'
GROUP BY crawl_id, c.total_pages, next_page
