WITH results AS (
  SELECT season,
         unnest([home_team_id, visitor_team_id]) AS team_id,
         unnest([home_team_score > visitor_team_score, visitor_team_score > home_team_score]) AS won
  FROM newest_games
  WHERE status = 'Final'
)
SELECT team_id, season,
       count(*) FILTER (won) AS team_wins,
       count(*) AS team_games_played,
       team_wins / team_games_played AS team_win_percentage,
       CASE WHEN team_win_percentage >= 0.5 THEN 1 ELSE 0 END AS in_playoff_hunt
FROM results
WHERE team_id IS NOT NULL AND won IS NOT NULL
GROUP BY team_id, season
