SELECT txn_id, model_name, round(p, 6) AS probability, p >= 0.5 AS is_fraud,
       CASE WHEN p >= 0.7 THEN 'HIGH' WHEN p >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM {_card_scores}
