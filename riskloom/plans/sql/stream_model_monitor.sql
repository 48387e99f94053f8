SELECT model_name, CASE WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       count(*) AS n_scored,
       count(*) FILTER (true_label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (true_label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (true_label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (true_label = 0 AND prediction = 0) AS tn,
       n_scored - tp - fp - fn - tn AS n_unjudged, (tp + fn) / nullif(n_scored - n_unjudged, 0) AS positive_rate,
       (10 * fp + 100 * fn)::DOUBLE AS flat_cost
FROM model_scores
WHERE isfinite(score)
GROUP BY model_name, risk_level
