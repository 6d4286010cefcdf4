SELECT row_number() OVER (ORDER BY crawl_id, page, fetch_id, pos) - 1 AS row_index,
       id, date,
       home_team_id, home_team_abbreviation, home_team_city, home_team_conference,
       home_team_full_name, home_team_score,
       period, postseason, season, status, time,
       visitor_team_score, visitor_team_id, visitor_team_abbreviation, visitor_team_city,
       visitor_team_conference, visitor_team_full_name,
       {SIDES: CASE WHEN low_# = high_# THEN 0
                    ELSE (#_team_score - low_#) / (high_# - low_#) END AS #_team_score_scaled}
FROM game_records,
     (SELECT {SIDES: min(#_team_score) AS low_#, max(#_team_score) AS high_#} FROM game_records)
