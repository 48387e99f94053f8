WITH inputs AS (
    SELECT * FROM {card_model_features} UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE txn_id)))
    WHERE txn_id IN (SELECT txn_id FROM {_cards} WHERE COLUMNS('^v\d+$') IS NOT NULL AND amount >= 0)
)
SELECT * FROM {_tree_scores}
