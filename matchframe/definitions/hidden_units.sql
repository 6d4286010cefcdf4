-- The stored network, with one row per hidden unit.
SELECT u.unit,
       list(coalesce(w.weight, 0) ORDER BY s.slot) AS bias_and_weights,
       (SELECT coalesce(sum(weight), 0) FROM net_weights
        WHERE layer = 2 AND unit = 0 AND slot = u.unit) AS output_weight,
       (SELECT coalesce(sum(weight), 0) FROM net_weights
        WHERE layer = 2 AND unit = 0 AND slot = -1) AS output_bias
FROM range(64) u(unit)
JOIN range(-1, 19) s(slot) ON true
LEFT JOIN net_weights w ON w.layer = 1 AND w.unit = u.unit AND w.slot = s.slot
GROUP BY u.unit
