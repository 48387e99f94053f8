WITH scores AS (SELECT * FROM detector_scores WHERE isfinite(raw_score)),
fitted AS (
    SELECT detector, min(raw_score) AS lo, max(raw_score) AS hi,
           round(CASE detector WHEN 'isolation_forest' THEN quantile_cont(raw_score, 0.998)
                               WHEN 'kmeans' THEN quantile_cont(raw_score, 0.99)
                               ELSE quantile_cont(raw_score, 0.95) END, 9) AS cutoff
    FROM scores
    WHERE data_split = 'train'
    GROUP BY detector
)
SELECT detector, case_id,
       (raw_score - min(raw_score) OVER batch) / (max(raw_score) OVER batch - min(raw_score) OVER batch + 1e-8)
           AS batch_score,
       CASE WHEN lo IS NOT NULL THEN least(greatest((raw_score - lo) / (hi - lo + 1e-8), 0), 1) END AS fitted_score,
       cutoff, (raw_score > cutoff)::INT AS prediction
FROM scores LEFT JOIN fitted USING (detector)
WHERE data_split = 'test'
WINDOW batch AS (PARTITION BY detector)
