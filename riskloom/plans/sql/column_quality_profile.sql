WITH cells AS (
    SELECT 'card_txn' AS table_name, *, false AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM card_txn) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loans', *, column_name = 'status'
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ledger', *, column_name IN ('trans_type', 'operation', 'k_symbol', 'bank', 'other_account')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
distinct_rows AS (
    SELECT 'card_txn' AS table_name, count(*) AS n_distinct
    FROM (SELECT DISTINCT nullif(COLUMNS(* EXCLUDE txn_id)::DOUBLE, 'nan'::DOUBLE) FROM card_txn)
    UNION ALL
    SELECT 'loans', count(*)
    FROM (SELECT DISTINCT * REPLACE (nullif(amount, 'nan') AS amount, nullif(payments, 'nan') AS payments) FROM loans)
    UNION ALL
    SELECT 'ledger', count(*)
    FROM (SELECT DISTINCT * REPLACE (nullif(amount, 'nan') AS amount, nullif(balance, 'nan') AS balance) FROM ledger)
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR (NOT is_text AND cell IN ('nan', '-nan'))) AS n_missing,
       100 * n_missing / n_rows AS missing_pct,
       count(*) FILTER (NOT is_text AND cell IN ('inf', '-inf')) AS n_infinite,
       n_rows - max(n_distinct) AS duplicate_rows
FROM cells JOIN distinct_rows USING (table_name)
GROUP BY table_name, column_name
