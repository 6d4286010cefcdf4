SELECT player_id, player_first_name, player_last_name,
       CASE WHEN NOT list_bool_and([{PLAYER_NAME: coalesce(# SIMILAR TO '[^ \t\n\r\f\v]+', false)}])
            THEN 'unreachable'
            WHEN count(*) OVER (PARTITION BY player_first_name, player_last_name) > 1
            THEN 'shared' END AS problem,
       count(*) AS row_count
FROM box_scores
WHERE player_id IS NOT NULL
GROUP BY player_id, player_first_name, player_last_name
QUALIFY problem IS NOT NULL
