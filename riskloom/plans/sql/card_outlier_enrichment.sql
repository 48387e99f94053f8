SELECT feature, count(side) AS n_outliers, 100 * n_outliers / count(*) AS outlier_pct,
       count(side) FILTER (fraud_label = 1) AS fraud_outliers,
       coalesce(100 * fraud_outliers / nullif(n_outliers, 0), 0) AS outlier_fraud_pct,
       100 * count(*) FILTER (fraud_label = 1) / count(*) AS overall_fraud_pct,
       outlier_fraud_pct / nullif(overall_fraud_pct, 0) AS enrichment
FROM {_fenced_cells}
GROUP BY feature
