-- The card table with NaN and infinities as null.
SELECT txn_id, fraud_label, if(isfinite(COLUMNS('^(time_s|v\d+|amount)$')), COLUMNS('^(time_s|v\d+|amount)$'), NULL)
FROM card_txn
