-- One row per finished game and side with a team.
SELECT id AS game_id, season, read_instant(date) AS moment, side, team_id, won::INTEGER AS won
FROM current_games,
     LATERAL (VALUES ('home', home_team_id, home_team_score > visitor_team_score),
                     ('visitor', visitor_team_id, visitor_team_score > home_team_score)
     ) AS sides(side, team_id, won)
WHERE is_finished AND team_id IS NOT NULL
