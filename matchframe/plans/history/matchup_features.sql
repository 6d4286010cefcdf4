WITH sides AS (
  SELECT game_id, 'home' AS side, game_home_team_id AS team_id, home_win AS won FROM opening_rows
  UNION ALL
  SELECT game_id, 'visitor', game_visitor_team_id,
         coalesce(game_visitor_team_score > game_home_team_score, false)
  FROM opening_rows
)
SELECT game_id, side, team_id, won,
       count(player_id) AS player_count, {FEATURES: avg(avg_#) AS avg_#}
FROM sides
LEFT JOIN pregame_means USING (game_id, team_id)
GROUP BY ALL
