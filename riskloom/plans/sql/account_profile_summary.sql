WITH bookings AS {_bookings}
SELECT count(*) AS n_accounts,
       (SELECT 12 + count(DISTINCT trans_type) + count(DISTINCT operation) FROM bookings) AS n_features,
       avg(n) AS mean_transactions, median(n) AS median_transactions
FROM (SELECT count(*) AS n FROM bookings GROUP BY account_id)
