SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_pop(value) AS std
FROM (SELECT unnest([{FEATURES: '#'}]) AS column_name)
LEFT JOIN (SELECT unnest([{FEATURES: '#'}]) AS column_name, unnest([{FEATURES: #}]) AS value
           FROM typed_box
           WHERE pts IS NOT NULL) USING (column_name)
GROUP BY ALL
