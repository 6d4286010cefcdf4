SELECT * EXCLUDE (moment) REPLACE (moment AS game_date)
FROM typed_box
WHERE moment < (SELECT max(moment) FROM opening_rows)
