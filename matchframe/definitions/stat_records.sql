-- The records of the box-score feed as flat rows.
SELECT fetch_id, crawl_id, page, fetched_at, pos,
       (record ->> 'id')::BIGINT AS id,
       statistics.* REPLACE (record ->> 'min' AS min),
       (record ->> '$.game.id')::BIGINT AS game_id,
       record ->> '$.game.date' AS game_date,
       (record ->> '$.game.season')::BIGINT AS game_season,
       {SIDES: (record ->> '$.game.#_team_id')::BIGINT AS game_#_team_id,
               (record ->> '$.game.#_team_score')::DOUBLE AS game_#_team_score},
       (record ->> '$.player.id')::BIGINT AS player_id,
       record ->> '$.player.first_name' AS player_first_name,
       record ->> '$.player.last_name' AS player_last_name,
       (record ->> '$.player.height_feet')::DOUBLE AS player_height_feet,
       (record ->> '$.player.height_inches')::DOUBLE AS player_height_inches,
       (record ->> '$.player.weight_pounds')::DOUBLE AS player_weight_pounds,
       (record ->> '$.team.id')::BIGINT AS team_id,
       record ->> '$.team.abbreviation' AS team_abbreviation
FROM feed_records,
     LATERAL (SELECT {FEATURES: TRY_CAST(record ->> '#' AS DOUBLE) AS #}) AS statistics
WHERE feed = 'stats'
