SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN x < lower_fence - 1e-9 THEN 'low' WHEN x > upper_fence + 1e-9 THEN 'high' END AS side
FROM {_card_cells}
JOIN (SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM {_card_cells} GROUP BY feature)
USING (feature)
WHERE feature != 'time_s'
