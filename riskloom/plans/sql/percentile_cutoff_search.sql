WITH scores AS (SELECT * FROM detector_scores WHERE isfinite(raw_score)),
cutoffs AS (
    SELECT detector, unnest([90, 92, 94, 95, 96, 97, 98, 99]) AS pct,
           round(unnest(quantile_cont(raw_score, [0.9, 0.92, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99])), 9) AS cutoff
    FROM scores
    WHERE data_split = 'train'
    GROUP BY detector
),
trials AS (
    SELECT detector, pct, cutoff, count(*) FILTER (true_label = 1 AND raw_score > cutoff) AS tp,
           count(*) FILTER (true_label = 0 AND raw_score > cutoff) AS fp,
           count(*) FILTER (true_label = 1 AND raw_score <= cutoff) AS fn, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM cutoffs LEFT JOIN (SELECT * FROM scores WHERE data_split = 'validation') USING (detector)
    GROUP BY detector, pct, cutoff
)
SELECT *, pct = if(first(f1) OVER by_quality = 0, 95, first(pct) OVER by_quality) AS chosen
FROM trials
WINDOW by_quality AS (PARTITION BY detector ORDER BY f1 DESC, pct)
