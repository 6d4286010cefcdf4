-- The newest record of each game.
SELECT *, count(*) OVER (PARTITION BY id) AS times_seen
FROM game_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
