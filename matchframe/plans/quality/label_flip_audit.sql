SELECT raw.game_id, raw.source,
       {SIDES: raw.game_#_team_score AS #_score},
       {SIDES: scaled.game_#_team_score AS #_scaled},
       raw.home_win AS raw_home_win,
       home_scaled > visitor_scaled AS scaled_home_win
FROM opening_rows raw
JOIN normalized_box scaled USING (row_no)
WHERE raw_home_win <> scaled_home_win
