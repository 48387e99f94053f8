SELECT loan_id, is_default, payment_to_amount, amount_per_month, total_expected_payment, overpayment_ratio,
       implied_interest, implied_interest_rate, log_amount, amount_percentile,
       is_short_term, is_medium_term, is_long_term, duration_bin
FROM {_loan_terms}
