WITH profile AS (SELECT * FROM {column_quality_profile} WHERE table_name = 'card_txn')
SELECT count(*) AS n_rows, count(*) FILTER (fraud_label = 1) AS n_fraud, count(*) FILTER (fraud_label = 0) AS n_normal,
       n_rows - n_fraud - n_normal AS n_unlabelled, 100 * n_fraud / nullif(n_rows, 0) AS fraud_pct,
       n_normal / nullif(n_fraud, 0) AS imbalance_ratio,
       (n_normal + n_fraud) / nullif(2 * n_normal, 0) AS weight_normal,
       (n_normal + n_fraud) / nullif(2 * n_fraud, 0) AS weight_fraud,
       (SELECT sum(n_missing)::BIGINT FROM profile) AS missing_cells,
       (SELECT max(duplicate_rows) FROM profile) AS duplicate_rows,
       min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_mean
FROM {_cards}
