SELECT txn_id, time_s, row_number() OVER in_time AS seq_no, (sum(fraud_label) OVER in_time)::BIGINT AS frauds_so_far
FROM {_timed_cards}
WINDOW in_time AS (ORDER BY time_s, txn_id)
