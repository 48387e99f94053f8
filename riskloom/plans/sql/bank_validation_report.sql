WITH missing AS (
    SELECT table_name, sum(n_missing) AS n FROM {column_quality_profile}
    WHERE table_name != 'card_txn'
      AND column_name NOT IN ('status', 'trans_type', 'operation', 'k_symbol', 'bank', 'other_account')
    GROUP BY table_name
),
checks(table_name, check_name, violations, allowed) AS (
    SELECT unnest(['loans', 'ledger']), 'missing_columns', 0, 0
    UNION ALL SELECT 'loans', 'duplicate_ids', count(*) - count(DISTINCT loan_id), 0 FROM loans
    UNION ALL SELECT 'ledger', 'duplicate_ids', count(*) - count(DISTINCT trans_id), 0 FROM ledger
    UNION ALL SELECT table_name, 'missing_values', n, if(table_name = 'ledger', 2 * (SELECT count(*) FROM ledger), 0)
        FROM missing
    UNION ALL SELECT 'loans', 'invalid_status', count(*), 0 FROM {_loans} WHERE status NOT IN ('A', 'B', 'C', 'D')
    UNION ALL SELECT 'loans', 'nonpositive_amount', count(*), 0 FROM loans WHERE amount <= 0
    UNION ALL SELECT 'loans', 'nonpositive_duration', count(*), 0 FROM loans WHERE duration <= 0
)
SELECT table_name, check_name, violations::BIGINT AS violations, violations <= allowed AS passed,
       bool_and(violations <= allowed) OVER (PARTITION BY table_name) AS table_valid
FROM checks
