SELECT {GAME: #},
       CASE WHEN id IN (SELECT id FROM current_games) THEN 'updated' ELSE 'inserted' END AS action
FROM newest_games
UNION ALL
SELECT {GAME: #}, 'kept'
FROM (SELECT * REPLACE (read_instant(date) AS date) FROM current_games)
WHERE id NOT IN (SELECT id FROM newest_games)
