WITH counts AS (
  SELECT t.moment, count(h.row_no) AS history_rows, count(DISTINCT h.player_id) AS history_players
  FROM (SELECT DISTINCT moment FROM opening_rows) t
  LEFT JOIN typed_box h ON h.moment < t.moment
  GROUP BY t.moment
)
SELECT game_id, moment AS game_time, history_rows, history_players
FROM opening_rows
JOIN counts USING (moment)
