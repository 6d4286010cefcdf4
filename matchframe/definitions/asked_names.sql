-- The first two words of every question about a player.
SELECT lookup_id, words[1] AS player_first_name, words[2] AS player_last_name
FROM (SELECT *, regexp_extract_all(player_name, '[^ \t\n\r\f\v]+') AS words FROM lookups)
WHERE kind = 'player'
