WITH cells AS (
    SELECT 'card_txn' AS table_name, feature, fraud_label::VARCHAR AS group_value, x FROM {_card_cells}
    WHERE fraud_label IN (0, 1) AND feature IN ('amount', 'v14', 'v12', 'v10', 'v17', 'v3') AND x IS NOT NULL
    UNION ALL
    SELECT 'loans', feature, status, x FROM {_loans} UNPIVOT (x FOR feature IN (amount, duration, payments))
    WHERE status IN ('A', 'B', 'C', 'D')
),
boxes AS (
    SELECT table_name, feature, group_value, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM cells
    GROUP BY ALL
)
SELECT boxes.*, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1) - 1e-9) AS whisker_low,
       max(x) FILTER (x <= q3 + 1.5 * (q3 - q1) + 1e-9) AS whisker_high
FROM boxes JOIN cells USING (table_name, feature, group_value)
GROUP BY ALL
