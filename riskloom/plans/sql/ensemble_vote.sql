SELECT case_id, b.prediction + f.prediction + a.prediction AS n_flagging,
       (2 * b.prediction + f.prediction + a.prediction) / 4 AS vote_share, (vote_share >= 0.5)::INT AS prediction
FROM model_scores b JOIN model_scores f USING (case_id) JOIN model_scores a USING (case_id)
WHERE b.model_name = 'boosted_trees_tuned' AND f.model_name = 'random_forest_tuned'
  AND a.model_name = 'autoencoder_tuned'
  AND b.prediction IN (0, 1) AND f.prediction IN (0, 1) AND a.prediction IN (0, 1)
