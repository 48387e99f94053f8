SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
       q3 - q1 AS iqr,
       CASE WHEN n >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness,
       CASE WHEN n >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis
FROM (SELECT feature, x FROM {_card_cells} UNION ALL SELECT 'fraud_label', fraud_label FROM card_txn)
GROUP BY feature
