SELECT txn_id, max(p) FILTER (model_name = 'boosted_trees') AS supervised_score,
       max(p) FILTER (model_name = 'isolation_forest') AS anomaly_score,
       0.7 * supervised_score + 0.3 * anomaly_score AS combined_score, (combined_score >= 0.5)::INT AS prediction,
       CASE WHEN combined_score >= 0.7 THEN 'HIGH' WHEN combined_score >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM {_card_scores}
GROUP BY txn_id
