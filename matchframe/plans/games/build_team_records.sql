SELECT team_id, season, full_name,
       sum(won)::BIGINT AS team_wins,
       count(*) AS team_games_played,
       avg(won) AS team_win_percentage,
       CASE WHEN avg(won) >= 0.5 THEN 1 ELSE 0 END AS in_playoff_hunt
FROM team_results
LEFT JOIN teams USING (team_id)
GROUP BY team_id, season, full_name
