WITH cells AS (SELECT * FROM {_card_cells} WHERE fraud_label IN (0, 1) AND x IS NOT NULL),
ranges AS (
    SELECT feature, fraud_label, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi, (hi - lo) / 50 AS width
    FROM cells
    GROUP BY feature, fraud_label
),
counts AS (
    SELECT feature, fraud_label, least(floor(50 * (x - lo) / (hi - lo)), 49) AS bin_no, count(*) AS found
    FROM cells JOIN ranges USING (feature, fraud_label)
    GROUP BY ALL
)
SELECT feature, fraud_label, bin_no::INT AS bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
       coalesce(found, 0) AS n, n / (width * total) AS density
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) LEFT JOIN counts USING (feature, fraud_label, bin_no)
