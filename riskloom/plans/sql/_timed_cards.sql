SELECT txn_id, time_s, fraud_label FROM card_txn WHERE isfinite(time_s) AND fraud_label IN (0, 1)
