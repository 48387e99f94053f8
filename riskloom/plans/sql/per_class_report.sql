WITH counts AS {confusion_matrix},
classes AS (
    SELECT model_name, row_kind, hits / greatest(predicted, 1) AS precision, hits / greatest(support, 1) AS recall,
           2 * hits / greatest(predicted + support, 1) AS f1, support
    FROM (
        SELECT model_name, '0' AS row_kind, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM counts
        UNION ALL SELECT model_name, '1', tp, tp + fp, tp + fn FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(COLUMNS('precision|recall|f1')), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(COLUMNS('precision|recall|f1') * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
