SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       min(filled) AS min_value, max(filled) AS max_value,
       avg(filled) AS mean, stddev_pop(filled) AS std
FROM (SELECT *, coalesce(value, 0) AS filled
      FROM (SELECT unnest([{SCALED: '#'}]) AS column_name, unnest([{SCALED: #}]) AS value
            FROM typed_records))
GROUP BY column_name
