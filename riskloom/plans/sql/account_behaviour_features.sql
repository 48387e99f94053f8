WITH shares AS (
    SELECT account_id, trans_type, count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS p
    FROM {_bookings}
    GROUP BY account_id, trans_type
)
SELECT account_id, n_transactions AS tx_frequency,
       amount_std / (abs(amount_mean) + 1) AS amount_cv,
       amount_max / (abs(amount_mean) + 1) AS amount_max_ratio,
       amount_min / (abs(amount_mean) + 1) AS amount_min_ratio,
       amount_sum / (n_transactions + 1) AS avg_transaction_size,
       abs(balance_mean) / (balance_std + 1) AS balance_stability,
       balance_std / (abs(balance_mean) + 1) AS balance_cv,
       balance_max - balance_min AS balance_range,
       balance_range / (abs(balance_mean) + 1) AS balance_range_ratio,
       if(balance_min < 0, 1, 0) AS had_negative_balance,
       (abs(balance_min) - balance_min) / 2 AS negative_balance_depth,
       (balance_mean - balance_median) / (balance_std + 1) AS balance_skew_indicator,
       if((SELECT count(DISTINCT trans_type) FROM shares) > 1, diversity, NULL) AS tx_type_diversity
FROM {account_profile}
JOIN (SELECT account_id, -sum(p * ln(p + 1e-10)) AS diversity FROM shares GROUP BY account_id) USING (account_id)
