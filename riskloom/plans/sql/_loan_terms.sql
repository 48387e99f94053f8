SELECT *,
       payments / nullif(amount + 1, 0) AS payment_to_amount,
       amount / nullif(duration + 1::DOUBLE, 0) AS amount_per_month,
       payments * duration AS total_expected_payment,
       total_expected_payment / nullif(amount + 1, 0) AS overpayment_ratio,
       total_expected_payment - amount AS implied_interest,
       100 * implied_interest / nullif(amount * duration + 1, 0) AS implied_interest_rate,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       CASE WHEN amount IS NOT NULL THEN
           (rank() OVER (ORDER BY amount NULLS LAST) + (count(*) OVER (PARTITION BY amount) - 1) / 2)
           / count(amount) OVER () END AS amount_percentile,
       if(duration <= 12, 1, 0) AS is_short_term,
       if(duration BETWEEN 13 AND 36, 1, 0) AS is_medium_term,
       if(duration > 36, 1, 0) AS is_long_term,
       CASE WHEN duration > 0 THEN
           ['0-12', '13-24', '25-36', '37-48', '49-60', '60+'][least((duration - 1) // 12, 5) + 1] END AS duration_bin
FROM {_loans}
