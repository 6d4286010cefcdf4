-- The records of the games feed as flat rows, dated by instant.
SELECT * REPLACE (read_instant(date) AS date)
FROM (
  SELECT fetch_id, crawl_id, page, fetched_at, pos,
         (record ->> 'id')::BIGINT AS id,
         record ->> 'date' AS date,
         (record ->> 'period')::BIGINT AS period,
         (record ->> 'postseason')::BOOLEAN AS postseason,
         (record ->> 'season')::BIGINT AS season,
         record ->> 'status' AS status,
         record ->> 'time' AS time,
         {SIDES: (record ->> '#_team_score')::BIGINT AS #_team_score,
                 (record ->> '$.#_team.id')::BIGINT AS #_team_id,
                 record ->> '$.#_team.abbreviation' AS #_team_abbreviation,
                 record ->> '$.#_team.city' AS #_team_city,
                 record ->> '$.#_team.conference' AS #_team_conference,
                 record ->> '$.#_team.full_name' AS #_team_full_name}
  FROM feed_records
  WHERE feed = 'games'
)
