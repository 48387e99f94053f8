SELECT *
FROM (
    SELECT account_id,
           CASE WHEN bool_and(is_history) THEN 'unchanged' WHEN bool_or(is_history) THEN 'updated' ELSE 'inserted' END
               AS change_kind
    FROM (SELECT account_id, coalesce(trans_date < DATE '2024-12-01', false) AS is_history FROM ledger)
    GROUP BY account_id
)
JOIN {account_profile} USING (account_id)
