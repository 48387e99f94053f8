SELECT txn_id,
       (COLUMNS(* EXCLUDE txn_id) - median(COLUMNS(* EXCLUDE txn_id)) OVER ())
       / coalesce(nullif(quantile_cont(COLUMNS(* EXCLUDE txn_id), 0.75) OVER ()
                         - quantile_cont(COLUMNS(* EXCLUDE txn_id), 0.25) OVER (), 0), 1)
FROM (SELECT * EXCLUDE fraud_label FROM {_cards})
