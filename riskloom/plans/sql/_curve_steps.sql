SELECT *, if(point_no = 0, 1, tp / (tp + fp)) AS precision, tpr - lag(tpr) OVER along AS recall_gain,
       (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS roc_strip,
       lag(if(point_no = 0, 1, tp / (tp + fp))) OVER along AS previous_precision
FROM {roc_points}
WINDOW along AS (PARTITION BY model_name ORDER BY point_no)
