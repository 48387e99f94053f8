WITH cells AS (SELECT * FROM {_loans} UNPIVOT (x FOR feature IN (amount, duration, payments))),
ranges AS (
    SELECT feature, is_default, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS margin,
           min(x) - margin AS lo, max(x) + margin AS hi, (hi - lo) / 25 AS width
    FROM cells
    GROUP BY feature, is_default
),
counts AS (
    SELECT feature, is_default, least(floor(25 * (x - lo) / (hi - lo)), 24) AS bin_no, count(*) AS found
    FROM cells JOIN ranges USING (feature, is_default)
    GROUP BY ALL
)
SELECT feature, is_default, bin_no::INT AS bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
       coalesce(found, 0) AS n, n / (width * total) AS density
FROM (SELECT *, unnest(range(25)) AS bin_no FROM ranges) LEFT JOIN counts USING (feature, is_default, bin_no)
