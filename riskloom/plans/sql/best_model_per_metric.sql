SELECT metric, model_name, best_value
FROM {model_comparison}
UNPIVOT (best_value FOR metric IN (accuracy, "precision", recall, f1, roc_auc, average_precision))
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY round(best_value, 12) DESC, model_name) = 1
