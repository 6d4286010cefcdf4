-- Normalized box scores with the stored network's output.
SELECT b.*,
       (SELECT any_value(output_bias) + sum(
                 output_weight * greatest(0, list_dot_product(bias_and_weights, [1, {FEATURES: b.#}])))
        FROM hidden_units) AS prediction
FROM normalized_box b
