SELECT model_name,
       count(*) FILTER (true_label = 0 AND prediction = 0) AS tn, count(*) FILTER (true_label < prediction) AS fp,
       count(*) FILTER (true_label > prediction) AS fn, count(*) FILTER (true_label = 1 AND prediction = 1) AS tp,
       100 * tn / count(*) AS tn_pct, 100 * fp / count(*) AS fp_pct,
       100 * fn / count(*) AS fn_pct, 100 * tp / count(*) AS tp_pct,
       fp / greatest(fp + tn, 1) AS false_positive_rate, fn / greatest(fn + tp, 1) AS false_negative_rate,
       tn / greatest(tn + fp, 1) AS specificity
FROM {_scored}
GROUP BY model_name
