SELECT txn_id, field_name,
       CASE WHEN x IS NULL THEN 'missing' WHEN NOT isfinite(x) THEN 'not_finite'
            WHEN field_name = 'amount' AND x < 0 THEN 'negative' END AS problem
FROM card_txn UNPIVOT INCLUDE NULLS (x FOR field_name IN (COLUMNS('^(v\d+|amount)$')))
WHERE problem IS NOT NULL
