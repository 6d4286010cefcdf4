SELECT source, column_name,
       count(value) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM (SELECT source, unnest([{SCALED: '#'}]) AS column_name, unnest([{SCALED: #}]) AS value
      FROM typed_box)
GROUP BY ALL
