WITH cells AS (
  SELECT raw.source,
         unnest([{SCALED: '#'}]) AS column_name,
         unnest([{SCALED: raw.#::VARCHAR}]) AS text,
         unnest([{SCALED: typed.#}]) AS number
  FROM box_scores raw
  JOIN typed_box typed USING (row_no)
)
SELECT source, column_name,
       count(*) AS row_count,
       count(number) AS number_count,
       count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text SIMILAR TO '[0-9]+:[0-9][0-9]') AS clock_count,
       count(*) FILTER (number IS NULL AND text NOT SIMILAR TO '[0-9]+:[0-9][0-9]') AS other_count,
       coalesce(bool_or(number IS NULL) AND min(number) > 0, false) AS lowers_minimum
FROM cells
GROUP BY ALL
