SELECT *
FROM (SELECT DISTINCT loan_id, account_id FROM loans)
JOIN (
    SELECT account_id, count(*) AS n_overdrafts, -min(balance) AS negative_balance_depth,
           min(trans_date) AS first_overdraft, max(trans_date) AS last_overdraft
    FROM {_bookings}
    WHERE balance < 0
    GROUP BY account_id
) USING (account_id)
