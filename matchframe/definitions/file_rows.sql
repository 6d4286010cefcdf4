-- The sound lines of the raw CSV files as box scores, with the names that their file has.
SELECT file_name, line_no, names, whole.id, statistics.* REPLACE (texts.min AS min),
       whole.game_id, texts.game_date, whole.game_season,
       {SIDES: whole.game_#_team_id, numbers.game_#_team_score},
       whole.player_id, {PLAYER_NAME: texts.#}, {BODY_MEASURES: numbers.#},
       whole.team_id, texts.team_abbreviation
FROM (
  SELECT file_name, line_no, list(name) AS names,
         struct_pack({BOX: # := any_value(field) FILTER (name = '#')}) AS texts,
         struct_pack({BOX: # := any_value(number) FILTER (name = '#')}) AS numbers,
         struct_pack({BOX: # := any_value(digits) FILTER (name = '#')}) AS whole
  FROM (SELECT *, read_number(field) AS number,
               CASE WHEN field SIMILAR TO '[0-9]+' THEN TRY_CAST(field AS BIGINT) END AS digits
        FROM file_fields)
  GROUP BY file_name, line_no
), LATERAL (SELECT {FEATURES: numbers.# AS #}) AS statistics
