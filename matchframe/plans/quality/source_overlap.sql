WITH lines AS (
  FROM typed_box QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY row_no) = 1
)
SELECT a.source AS source_a, b.source AS source_b,
       count(*) AS shared_ids,
       count(*) FILTER (list_bool_or([{FEATURES: a.# IS DISTINCT FROM b.#}])) AS conflicting_ids,
       min(a.id) AS first_id,
       max(a.id) AS last_id
FROM lines a
JOIN lines b ON a.id = b.id AND a.source < b.source
GROUP BY ALL
