WITH cleaned AS {_loans}
SELECT status, count(loan_id) AS n_loans, 100 * n_loans / nullif((SELECT count(*) FROM cleaned), 0) AS pct,
       (status = 'D')::INT AS is_default,
       (SELECT sum(1 - is_default) / nullif(sum(is_default), 0) FROM cleaned) AS imbalance_ratio
FROM (SELECT status, loan_id FROM cleaned UNION ALL SELECT unnest(['A', 'B', 'C', 'D']), NULL)
GROUP BY status
