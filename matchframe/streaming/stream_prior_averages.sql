SELECT t.player_id, t.moment AS as_of,
       count(h.row_no) AS history_rows, {FEATURES: avg(h.#) AS avg_#}
FROM (SELECT DISTINCT player_id, moment FROM typed_box) t
LEFT JOIN typed_box h ON h.player_id = t.player_id AND h.moment < t.moment
WHERE t.player_id IS NOT NULL AND t.moment IS NOT NULL
GROUP BY ALL
