WITH checks AS (
    SELECT unnest(['missing_columns', 'non_numeric_columns', 'negative_amount', 'invalid_label',
                   'missing_values', 'infinite_values', 'duplicate_rows', 'extreme_imbalance']) AS check_name,
           unnest(repeat(['error'], 4) || repeat(['warning'], 4)) AS severity,
           unnest([0, 0, (SELECT count(*) FROM card_txn WHERE amount < 0), n_unlabelled, missing_cells,
                   (SELECT sum(n_infinite) FROM {column_quality_profile} WHERE table_name = 'card_txn'), duplicate_rows,
                   if(least(n_fraud, n_normal) > 0 AND least(n_fraud, n_normal) * 1000 < n_fraud + n_normal, 1, 0)
                  ])::BIGINT AS violations
    FROM {card_dataset_summary}
)
SELECT *, violations = 0 AS passed, bool_and(violations = 0 OR severity = 'warning') OVER () AS table_valid FROM checks
