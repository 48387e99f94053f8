WITH timed AS (SELECT *, min(time_s) OVER () AS lo, max(time_s) OVER () AS hi FROM {_timed_cards}),
counts AS (
    SELECT if(time_s = lo, 0, least(ceil(48 * (time_s - lo) / (hi - lo)), 48) - 1) AS bucket_no,
           count(*) AS n, sum(fraud_label)::BIGINT AS frauds
    FROM timed
    GROUP BY ALL
)
SELECT bucket_no::INT AS bucket_no, lo + bucket_no * (hi - lo) / 48 AS start_s,
       lo + (bucket_no + 1) * (hi - lo) / 48 AS end_s,
       coalesce(n, 0) AS n_rows, coalesce(frauds, 0) AS n_fraud, frauds / n AS fraud_rate
FROM (SELECT *, unnest(range(48)) AS bucket_no FROM (SELECT DISTINCT lo, hi FROM timed))
LEFT JOIN counts USING (bucket_no)
