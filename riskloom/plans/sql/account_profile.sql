SELECT account_id, count(trans_id) AS n_transactions,
       avg(amount) AS amount_mean, coalesce(stddev_samp(amount), 0) AS amount_std, min(amount) AS amount_min,
       max(amount) AS amount_max, coalesce(sum(amount), 0) AS amount_sum, median(amount) AS amount_median,
       avg(balance) AS balance_mean, coalesce(stddev_samp(balance), 0) AS balance_std, min(balance) AS balance_min,
       max(balance) AS balance_max, median(balance) AS balance_median
FROM {_bookings}
GROUP BY account_id
