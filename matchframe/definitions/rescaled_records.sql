-- Box-score records, zero-filled and scaled by the ranges of all stored box scores.
SELECT fetch_id, pos, id, game_id, player_id,
       {SCALED: CASE WHEN low_# = high_# THEN 0
                     ELSE (coalesce(#, 0) - low_#) / (high_# - low_#) END AS #},
       list_sum([{SCALED: CASE WHEN coalesce(#, 0) NOT BETWEEN low_# AND high_# THEN 1 ELSE 0 END}])
         ::INTEGER AS out_of_range
FROM typed_records,
     (SELECT {SCALED: min(coalesce(#, 0)) AS low_#, max(coalesce(#, 0)) AS high_#} FROM typed_box)
