SELECT g.game_id, g.side, g.team_id, g.season, g.won,
       count(e.won) AS games_before,
       coalesce(sum(e.won), 0)::BIGINT AS wins_before,
       avg(e.won) AS win_percentage,
       CASE WHEN avg(e.won) >= 0.5 THEN 1 ELSE 0 END AS in_playoff_hunt
FROM team_results g
LEFT JOIN team_results e
       ON e.team_id = g.team_id AND e.season IS NOT DISTINCT FROM g.season AND e.moment < g.moment
WHERE g.moment IS NOT NULL
GROUP BY g.game_id, g.side, g.team_id, g.season, g.won
