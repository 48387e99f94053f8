-- Each saved model's unrounded probability for the enclosing statement's inputs(txn_id, feature, x).
WITH RECURSIVE
scaled AS (
    SELECT txn_id, model_name, feature, (x - center) / spread AS x
    FROM inputs JOIN (SELECT model_name, unnest(scaler, recursive := true) FROM saved_models) USING (feature)
),
nodes AS (SELECT model_name, tree_no, unnest(nodes, recursive := true) FROM saved_trees),
walk AS (
    SELECT txn_id, nodes.* FROM (SELECT DISTINCT txn_id, model_name FROM scaled)
           JOIN nodes USING (model_name) WHERE node_no = 1
    UNION ALL
    SELECT txn_id, nodes.*
    FROM (SELECT txn_id, model_name, tree_no, 2 * node_no + (x >= node_value)::INT AS node_no
          FROM walk JOIN scaled USING (txn_id, model_name, feature) WHERE NOT is_leaf)
    JOIN nodes USING (model_name, tree_no, node_no)
)
SELECT txn_id, model_name,
       if(model_name = 'boosted_trees', 1 / (1 + exp(-sum(node_value))),
          least(greatest((pow(2, -avg(node_value) / 10.244771) - score_min) / (score_max - score_min + 1e-8), 0), 1))
              AS p
FROM walk JOIN saved_models USING (model_name)
WHERE is_leaf
GROUP BY txn_id, model_name, score_min, score_max
