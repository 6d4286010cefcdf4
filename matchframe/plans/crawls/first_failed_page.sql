SELECT crawl_id, total_pages,
       CASE WHEN total_pages IS NULL THEN 0
            WHEN next_page < total_pages THEN next_page END AS failed_page
FROM crawl_totals
WHERE feed = 'stats'
