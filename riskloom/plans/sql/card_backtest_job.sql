WITH scored AS (
    SELECT model_name, fraud_label, amount, p, round(p, 6) AS score
    FROM {_card_scores} JOIN card_txn USING (txn_id) WHERE fraud_label IN (0, 1)
), placed AS (
    SELECT *, avg(fraud_label) OVER down AS precision_here,
           sum(1 - fraud_label) OVER down - sum(1 - fraud_label) OVER (PARTITION BY model_name, score) / 2 AS above
    FROM scored WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
), ranking AS (
    SELECT model_name, 1 - avg(above) FILTER (fraud_label = 1) / nullif(sum(1 - fraud_label), 0) AS roc_auc,
           avg(precision_here) FILTER (fraud_label = 1) AS average_precision,
           row_number() OVER (ORDER BY average_precision DESC NULLS LAST, model_name)::INT AS model_rank
    FROM placed GROUP BY model_name
), decided AS (
    SELECT model_name, threshold_pct, count(*) AS n_cases,
           count(*) FILTER (fraud_label = 1 AND p >= threshold_pct / 100) AS tp,
           count(*) FILTER (fraud_label = 0 AND p >= threshold_pct / 100) AS fp,
           count(*) FILTER (fraud_label = 1) - tp AS fn, count(*) FILTER (fraud_label = 0) - fp AS tn,
           coalesce(sum(amount) FILTER (fraud_label = 1 AND p < threshold_pct / 100), 0) AS missed_amount
    FROM scored, (VALUES (30), (50), (70)) AS thresholds(threshold_pct) GROUP BY model_name, threshold_pct
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 10 * fp + missed_amount AS amount_cost,
       (10 * fp + 100 * fn)::DOUBLE AS flat_cost
FROM decided JOIN ranking USING (model_name)
