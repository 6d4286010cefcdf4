SELECT row_no, date, home_team_id, visitor_team_id, outcome,
       {SIDES: CASE WHEN #_team_id IS NOT NULL THEN sum(outcome) OVER # END::BIGINT AS #_running_wins,
               CASE WHEN #_team_id IS NOT NULL THEN count(*) OVER # END AS #_running_games,
               #_running_wins / #_running_games AS #_win_percentage}
FROM local_games
WHERE date >= TIMESTAMP '2020-01-01'
WINDOW {SIDES: # AS (PARTITION BY #_team_id ORDER BY date, row_no)}
