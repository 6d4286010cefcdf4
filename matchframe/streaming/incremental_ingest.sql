SELECT fetch_id, pos, crawl_id, page, {BOX: #} FROM stat_records
