-- The ledger rows that have an account, with finite numbers and cleaned categories.
SELECT trans_id, account_id, trans_date,
       if(isfinite(amount), amount, NULL) AS amount,
       if(isfinite(balance), balance, NULL) AS balance,
       coalesce(replace(regexp_replace(COLUMNS('^(trans_type|operation)$'),
                                       '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '"', ''), 'nan')
FROM ledger
WHERE account_id IS NOT NULL
