WITH bookings AS {_bookings},
used AS (
    SELECT account_id, feature, count(*) AS n
    FROM (SELECT account_id, unnest(['pct_type_' || trans_type, 'pct_op_' || operation]) AS feature FROM bookings)
    GROUP BY ALL
),
wanted AS (
    SELECT account_id, n_rows, unnest((SELECT list(DISTINCT feature) FROM used)) AS feature
    FROM (SELECT account_id, count(*) AS n_rows FROM bookings GROUP BY account_id)
)
SELECT account_id, feature, coalesce(n, 0) / n_rows AS share FROM wanted LEFT JOIN used USING (account_id, feature)
