SELECT account_id, CASE WHEN borrows AND books THEN 'both' WHEN borrows THEN 'loan_only' ELSE 'ledger_only' END
       AS membership
FROM (SELECT DISTINCT account_id, true AS borrows FROM loans)
FULL JOIN (SELECT DISTINCT account_id, true AS books FROM ledger) USING (account_id)
WHERE account_id IS NOT NULL
