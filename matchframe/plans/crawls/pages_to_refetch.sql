SELECT feed, crawl_id, page,
       count(fetch_id) AS attempts,
       arg_max_null(http_status, fetch_id) AS last_status
FROM (SELECT feed, crawl_id, unnest(range(coalesce(total_pages, 1))) AS page FROM crawl_totals)
LEFT JOIN responses USING (feed, crawl_id, page)
GROUP BY feed, crawl_id, page
HAVING count(records) = 0
