SELECT case_id, b.score AS boosted_score, f.score AS forest_score, a.score AS autoencoder_score,
       (2 * b.score + f.score + a.score) / 4 AS ensemble_score, (round(ensemble_score, 9) >= 0.5)::INT AS prediction
FROM model_scores b JOIN model_scores f USING (case_id) JOIN model_scores a USING (case_id)
WHERE b.model_name = 'boosted_trees_tuned' AND f.model_name = 'random_forest_tuned'
  AND a.model_name = 'autoencoder_tuned'
  AND isfinite(b.score) AND isfinite(f.score) AND isfinite(a.score)
