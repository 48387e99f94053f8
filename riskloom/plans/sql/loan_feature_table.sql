SELECT loan_id, account_id, duration_bin,
       coalesce(COLUMNS(* EXCLUDE (loan_id, account_id, duration_bin, loan_date, status)), 0)
FROM {_loan_features}
