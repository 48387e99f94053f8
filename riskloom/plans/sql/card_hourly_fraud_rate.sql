WITH timed AS {_timed_cards}
SELECT ((floor(time_s / 3600) % 24 + 24) % 24)::INT AS hour_of_day, count(*) AS n_rows,
       sum(fraud_label)::BIGINT AS n_fraud, 100 * avg(fraud_label) AS fraud_pct,
       (SELECT 100 * avg(fraud_label) FROM timed) AS overall_pct
FROM timed
GROUP BY hour_of_day
