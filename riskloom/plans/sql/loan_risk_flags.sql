SELECT loan_id, account_id, loan_to_balance, payment_to_avg_transaction, loan_to_transaction_history,
       stability_payment_ratio, had_negative_balance, high_balance_volatility, high_loan_to_balance, risk_flag_count
FROM {loan_feature_table}
