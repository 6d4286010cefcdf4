SELECT game_id, g.moment AS game_time, {SIDES: g.game_#_team_score AS #_team_score}, g.home_win,
       count(*) FILTER (
         b.moment IS DISTINCT FROM g.moment
         OR b.game_home_team_score IS DISTINCT FROM g.game_home_team_score
         OR b.game_visitor_team_score IS DISTINCT FROM g.game_visitor_team_score
       ) AS disagreeing_rows
FROM opening_rows g
JOIN typed_box b USING (game_id)
GROUP BY ALL
