WITH cells AS (
    SELECT txn_id, feature, x FROM {_card_cells}
    UNION ALL
    SELECT txn_id, 'fraud_label', if(fraud_label IN (0, 1), fraud_label, NULL) FROM card_txn
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n, nullif(corr(a.x, b.x), 'nan') AS r
FROM cells a JOIN cells b USING (txn_id)
GROUP BY ALL
