-- The responses of all feeds. `records` and `total_pages` are null unless a response is good.
SELECT * EXCLUDE (page_json),
       CASE WHEN json_type(page_json, '$.data') = 'ARRAY'
            THEN json_extract(page_json, '$.data[*]') END AS records,
       CASE WHEN json_type(page_json, '$.data') = 'ARRAY'
            THEN TRY_CAST(page_json ->> '$.meta.total_pages' AS BIGINT) END AS total_pages
FROM (
  SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
         CASE WHEN json_valid(body) THEN body END AS page_json
  FROM (SELECT 'games' AS feed, * FROM game_pages
        UNION ALL SELECT 'players', * FROM player_pages
        UNION ALL SELECT 'stats', * FROM stat_pages)
)
