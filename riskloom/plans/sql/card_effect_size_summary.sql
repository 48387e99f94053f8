SELECT effect_size, count(feature) AS n_features, count(*) FILTER (ks_p < 0.001) AS n_significant,
       arg_min(feature, d_rank) AS top_feature
FROM (SELECT unnest(['Large', 'Medium', 'Small', 'Negligible']) AS effect_size)
LEFT JOIN {card_discrimination_report} USING (effect_size)
GROUP BY effect_size
