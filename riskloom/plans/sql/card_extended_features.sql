WITH cards AS {_cards}
SELECT txn_id, time_s / 3600 - 24 * floor(time_s / 86400) AS hour_of_day, floor(time_s / 86400)::BIGINT AS day_no,
       if(hour_of_day >= 22 OR hour_of_day <= 6, 1, 0) AS is_night,
       CASE WHEN amount >= 0 THEN len([edge FOR edge IN [10, 50, 100, 500] IF amount > edge])::INT END
           AS amount_category,
       if(amount > (SELECT quantile_cont(amount, 0.95) FROM cards) + 1e-9, 1, 0) AS is_high_amount,
       (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) AS amount_zscore,
       v1 * v2 AS v1_v2, v3 * v4 AS v3_v4, v14 * v14 AS v14_squared,
       sqrt(list_sum([v * v FOR v IN [0, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10]])) AS magnitude_first_ten
FROM cards
