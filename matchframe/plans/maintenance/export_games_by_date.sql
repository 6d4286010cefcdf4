SELECT row_number() OVER (ORDER BY read_instant(games.date) NULLS LAST, row_no) - 1 AS row_index,
       * REPLACE (nullif(date, '') AS date, nullif(status, '') AS status,
                  {SIDES: nullif(#_team_full_name, '') AS #_team_full_name})
FROM games
