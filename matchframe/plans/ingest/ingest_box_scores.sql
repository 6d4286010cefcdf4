SELECT r.crawl_id, r.page, r.pos, {BOX: r.#}
FROM stat_records r
JOIN crawl_totals c ON c.feed = 'stats' AND c.crawl_id = r.crawl_id
WHERE r.page >= 0 AND r.page < c.total_pages AND r.page < c.next_page
  AND r.fetch_id IN (SELECT min(fetch_id) FROM responses
                     WHERE feed = 'stats' AND records IS NOT NULL GROUP BY crawl_id, page)
