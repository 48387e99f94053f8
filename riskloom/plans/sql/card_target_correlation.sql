SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INT AS abs_rank,
       CASE WHEN row_number() OVER (PARTITION BY sign(r) ORDER BY abs(r) DESC, feature) > 5 THEN NULL
            WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' END AS top_five
FROM (SELECT feature, nullif(corr(x, fraud_label) FILTER (fraud_label IN (0, 1)), 'nan') AS r
    FROM {_card_cells} GROUP BY ALL)
