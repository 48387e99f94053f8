SELECT model_name, metric, if(best_value = 0, 0.5, threshold_pct / 100) AS threshold, best_value
FROM {threshold_sweep} UNPIVOT (best_value FOR metric IN (f1, "precision", recall))
QUALIFY row_number() OVER (PARTITION BY model_name, metric ORDER BY best_value DESC, threshold_pct) = 1
