SELECT * FROM model_scores WHERE isfinite(score) AND true_label IN (0, 1) AND prediction IN (0, 1)
