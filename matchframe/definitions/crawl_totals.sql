-- Each crawl's page total and the lowest page, from 0, that has no good response.
SELECT feed, crawl_id, total_pages,
       list_min(list_filter(range(len(good) + 1), lambda p: NOT list_contains(good, p))) AS next_page
FROM (
  SELECT feed, crawl_id,
         arg_min(total_pages, fetch_id) FILTER (total_pages IS NOT NULL) AS total_pages,
         coalesce(list(page) FILTER (records IS NOT NULL), []) AS good
  FROM responses
  GROUP BY ALL
)
