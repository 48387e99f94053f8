SELECT case_id, score AS supervised_score, batch_score AS anomaly_score,
       0.7 * score + 0.3 * batch_score AS combined_score,
       (combined_score >= 0.5)::INT AS prediction
FROM {detector_flags} JOIN model_scores USING (case_id)
WHERE detector = 'isolation_forest' AND model_name = 'boosted_trees_tuned' AND isfinite(score)
