-- The records of the players feed as flat rows.
SELECT fetch_id, fetched_at, pos,
       (record ->> 'id')::BIGINT AS id,
       record ->> 'first_name' AS first_name,
       (record ->> 'height_feet')::BIGINT AS height_feet,
       (record ->> 'height_inches')::BIGINT AS height_inches,
       record ->> 'last_name' AS last_name,
       record ->> 'position' AS position,
       record ->> '$.team.abbreviation' AS team,
       (record ->> 'weight_pounds')::BIGINT AS weight_pounds,
       (record ->> '$.team.id')::BIGINT AS team_id
FROM feed_records
WHERE feed = 'players'
