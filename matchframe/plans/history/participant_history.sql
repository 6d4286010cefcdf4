WITH latest AS (
  FROM opening_rows WHERE moment IS NOT NULL ORDER BY moment DESC, game_id DESC LIMIT 1
)
SELECT * EXCLUDE (source, moment) REPLACE (moment AS game_date)
FROM typed_box
WHERE moment < (SELECT moment FROM latest)
  AND player_id IN (SELECT player_id FROM box_scores WHERE game_id = (SELECT game_id FROM latest))
