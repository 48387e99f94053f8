SELECT detector, data_split, count(*) AS n, avg(raw_score) AS mean, stddev_pop(raw_score) AS std,
       min(raw_score) AS min_value, median(raw_score) AS median, max(raw_score) AS max_value,
       max(if(data_split = 'train', quantile_cont(raw_score, 0.95), NULL)) OVER (PARTITION BY detector) AS cutoff
FROM detector_scores
WHERE isfinite(raw_score)
GROUP BY detector, data_split
