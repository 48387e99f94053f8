SELECT count(*) FILTER (membership != 'ledger_only') AS n_loan_accounts,
       count(*) FILTER (membership != 'loan_only') AS n_ledger_accounts,
       count(*) FILTER (membership = 'both') AS n_overlap,
       n_loan_accounts - n_overlap AS n_loan_only,
       n_ledger_accounts - n_overlap AS n_ledger_only,
       100 * n_overlap / nullif(n_loan_accounts, 0) AS overlap_pct,
       coalesce(overlap_pct < 50, false) AS low_overlap,
       n_loan_only = 0 AS is_valid
FROM {account_key_sets}
