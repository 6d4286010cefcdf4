WITH readings AS (
  SELECT is_stored, unnest([{FEATURES: '#'}]) AS column_name, unnest([{FEATURES: #}]) AS value
  FROM (SELECT true AS is_stored, {FEATURES: #} FROM typed_box
        UNION ALL SELECT false, {FEATURES: #} FROM typed_records)
), gaps AS (
  SELECT *, abs(count(value) FILTER (is_stored) OVER up_to / nullif(count(value) FILTER (is_stored) OVER whole, 0)
                - count(value) FILTER (NOT is_stored) OVER up_to
                  / nullif(count(value) FILTER (NOT is_stored) OVER whole, 0)) AS gap
  FROM readings
  WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       count(value) FILTER (is_stored) AS stored_count,
       count(*) FILTER (is_stored AND value IS NULL) AS stored_missing,
       avg(value) FILTER (is_stored) AS stored_mean,
       count(value) FILTER (NOT is_stored) AS crawled_count,
       count(*) FILTER (NOT is_stored AND value IS NULL) AS crawled_missing,
       avg(value) FILTER (NOT is_stored) AS crawled_mean,
       max(gap) AS distance
FROM (SELECT unnest([{FEATURES: '#'}]) AS column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY ALL
