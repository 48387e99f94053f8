SELECT txn_id, max(vote) FILTER (model_name = 'boosted_trees') AS boosted_trees_prediction,
       max(vote) FILTER (model_name = 'isolation_forest') AS isolation_forest_prediction,
       avg(vote) AS vote_share, (vote_share >= 0.5)::INT AS prediction
FROM (SELECT txn_id, model_name, (p >= 0.5)::INT AS vote FROM {_card_scores})
GROUP BY txn_id
