WITH sides AS (
  SELECT id AS game_id, unnest([{SIDES: '#'}]) AS side, unnest([{SIDES: #_team_id}]) AS team_id
  FROM current_games
  WHERE status = 'Scheduled'
), careers AS (
  SELECT r.team_id, b.player_id, {FEATURES: avg(#) AS #}
  FROM (SELECT DISTINCT id, team_id FROM players) r
  JOIN typed_box b ON b.player_id = r.id
  GROUP BY ALL
)
SELECT game_id, side, team_id, count(player_id) AS player_count, {FEATURES: avg(#) AS avg_#}
FROM sides
LEFT JOIN careers USING (team_id)
GROUP BY ALL
