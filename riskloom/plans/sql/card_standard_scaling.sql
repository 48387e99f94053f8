SELECT txn_id,
       (COLUMNS('^(time_s|v\d+|amount)$') - avg(if(fraud_label = 0, COLUMNS('^(time_s|v\d+|amount)$'), NULL)) OVER ())
       / coalesce(nullif(stddev_pop(if(fraud_label = 0, COLUMNS('^(time_s|v\d+|amount)$'), NULL)) OVER (), 0), 1)
FROM {_cards}
