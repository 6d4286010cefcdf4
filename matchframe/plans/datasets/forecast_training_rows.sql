SELECT b.row_no, b.game_id, b.player_id,
       [{FEATURES: coalesce(avg_#, 0)}] AS prior_means,
       CASE WHEN b.team_id = b.game_home_team_id THEN 1 ELSE 0 END AS at_home,
       team_wins / nullif(team_games_played, 0) AS team_win_percentage,
       greatest(0, 1 - floor(epoch(TIMESTAMP '2025-04-15' - read_wall_time(g.game_date)) / 86400) / 365)
         AS late_season_weight,
       b.pts AS target
FROM typed_box b
JOIN pregame_means m ON m.game_id = b.game_id AND m.player_id = b.player_id
JOIN opening_rows g ON g.game_id = b.game_id
LEFT JOIN teams t ON t.team_id = b.team_id
WHERE b.pts IS NOT NULL
