WITH models AS {model_comparison}
SELECT baseline.model_name[:-10] AS family, baseline.average_precision AS baseline_ap,
       tuned.average_precision AS tuned_ap,
       100 * (tuned_ap - baseline_ap) AS uplift
FROM models baseline JOIN models tuned ON tuned.model_name = baseline.model_name[:-10] || '_tuned'
WHERE suffix(baseline.model_name, '_baseline')
