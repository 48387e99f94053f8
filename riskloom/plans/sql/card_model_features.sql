SELECT * EXCLUDE (time_s, fraud_label),
       coalesce(sin(2 * pi() * time_s / 86400), 0) AS hour_sin,
       coalesce(cos(2 * pi() * time_s / 86400), 0) AS hour_cos,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       sqrt(list_sum([v * v FOR v IN [0, v3, v7, v10, v11, v12, v14, v16, v17]])) AS pca_magnitude,
       v14 * v12 AS v14_v12
FROM {_cards}
