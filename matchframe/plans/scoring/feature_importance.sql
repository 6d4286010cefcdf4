WITH means AS (
  SELECT unnest([{FEATURES: '#'}]) AS column_name, unnest([{FEATURES: avg(#)}]) AS mean_value FROM normalized_box
), masked AS (
  SELECT column_name, row_no, pts, prediction,
         any_value(output_bias) + sum(output_weight * greatest(0, list_dot_product(bias_and_weights, inputs))) AS changed
  FROM (SELECT column_name, row_no, pts, prediction, [1, {FEATURES: if(column_name = '#', mean_value, #)}] AS inputs
        FROM scored_box JOIN means ON true)
  JOIN hidden_units ON true
  GROUP BY ALL
)
SELECT column_name, mean_value,
       avg((prediction - pts) ** 2) AS mse,
       avg((changed - pts) ** 2) AS masked_mse,
       avg(abs(changed - prediction)) AS mean_shift
FROM means LEFT JOIN masked USING (column_name)
GROUP BY ALL
