SELECT fetch_id, pos, id, game_id, player_id, pts AS target,
       (SELECT any_value(output_bias) + sum(
                 output_weight * greatest(0, list_dot_product(bias_and_weights, [1, {FEATURES: r.#}])))
        FROM hidden_units) AS prediction
FROM rescaled_records r
