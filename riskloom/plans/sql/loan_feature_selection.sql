SELECT feature, min(x) AS min_value, max(x) AS max_value, coalesce(stddev_samp(x), 0) AS std, max(x) > min(x) AS kept
FROM {_loan_cells}
GROUP BY feature
