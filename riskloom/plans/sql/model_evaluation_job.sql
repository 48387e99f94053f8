SELECT model_name, model_rank, n_cases, average_precision, roc_auc, f1,
       threshold AS best_threshold, best_value AS f1_at_best_threshold,
       false_alerts, missed_cases, amount_cost, flat_cost
FROM {model_comparison}
JOIN (SELECT * FROM {optimal_threshold} WHERE metric = 'f1') USING (model_name)
JOIN {business_cost} USING (model_name)
