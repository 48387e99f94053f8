SELECT feature, avg(x) FILTER (is_default = 0) AS mean_good, avg(x) FILTER (is_default = 1) AS mean_default,
       round_even(100 * (mean_default - mean_good) / nullif(mean_good, 0), 1) AS diff_pct
FROM (SELECT * FROM {_loans} LEFT JOIN {account_profile} USING (account_id))
UNPIVOT INCLUDE NULLS (x FOR feature IN (n_transactions, amount_mean, amount_std, balance_mean, balance_std,
balance_min))
GROUP BY feature
