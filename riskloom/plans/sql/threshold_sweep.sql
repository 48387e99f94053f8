SELECT model_name, threshold_pct,
       count(*) FILTER (true_label = 1 AND score >= threshold_pct / 100) AS tp,
       count(*) FILTER (true_label = 0 AND score >= threshold_pct / 100) AS fp,
       count(*) FILTER (true_label = 1 AND score < threshold_pct / 100) AS fn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, unnest(range(10, 91, 5))::INT AS threshold_pct FROM {_scored})
GROUP BY model_name, threshold_pct
