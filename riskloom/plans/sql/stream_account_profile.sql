SELECT account_id, n_transactions, amount_sum, amount_mean, amount_std, amount_min, amount_max,
       balance_mean, balance_std, balance_min, balance_max
FROM {account_profile}
