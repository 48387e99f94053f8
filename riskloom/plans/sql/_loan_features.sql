-- Every loan feature, before nulls are filled.
WITH joined AS MATERIALIZED (
    SELECT *,
           amount / (abs(balance_mean) + 1) AS loan_to_balance,
           payments / (abs(amount_mean) + 1) AS payment_to_avg_transaction,
           amount / (abs(amount_sum) + 1) AS loan_to_transaction_history,
           balance_stability * (1 - payment_to_amount) AS stability_payment_ratio
    FROM {_loan_terms}
    LEFT JOIN {account_profile} USING (account_id)
    LEFT JOIN {account_behaviour_features} USING (account_id)
)
SELECT *, coalesce(had_negative_balance, 0) + high_balance_volatility + high_loan_to_balance AS risk_flag_count
FROM (
    SELECT *,
           if(balance_cv > (SELECT quantile_cont(balance_cv, 0.75) FROM joined) * (1 + 1e-15), 1, 0)
               AS high_balance_volatility,
           if(loan_to_balance > (SELECT quantile_cont(loan_to_balance, 0.75) FROM joined) * (1 + 1e-15), 1, 0)
               AS high_loan_to_balance
    FROM joined
)
