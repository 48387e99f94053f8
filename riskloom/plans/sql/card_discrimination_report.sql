WITH cells AS {_card_cells},
samples AS (SELECT feature, fraud_label AS label, x FROM cells WHERE fraud_label IN (0, 1) AND x IS NOT NULL),
effects AS (
    SELECT feature, count(x) FILTER (fraud_label = 0) AS n_normal, count(x) FILTER (fraud_label = 1) AS n_fraud,
           avg(x) FILTER (fraud_label = 0) AS mean_normal, avg(x) FILTER (fraud_label = 1) AS mean_fraud,
           stddev_samp(x) FILTER (fraud_label = 0) AS std_normal, stddev_samp(x) FILTER (fraud_label = 1) AS std_fraud,
           abs(mean_fraud - mean_normal) / (std_normal + 1e-8) AS mean_diff_ratio,
           abs(mean_fraud - mean_normal) / (sqrt((std_normal ** 2 + std_fraud ** 2) / 2) + 1e-8) AS cohens_d
    FROM cells
    GROUP BY feature
)
SELECT *,
       CASE WHEN cohens_d >= 0.8 THEN 'Large' WHEN cohens_d >= 0.5 THEN 'Medium'
            WHEN cohens_d >= 0.2 THEN 'Small' WHEN cohens_d >= 0 THEN 'Negligible' END AS effect_size,
       row_number() OVER (ORDER BY cohens_d DESC NULLS LAST, feature)::INT AS d_rank
FROM effects LEFT JOIN {_distribution_gaps} USING (feature)
