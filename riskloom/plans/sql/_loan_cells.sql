-- One row per loan row and candidate feature.
WITH features AS (SELECT account_id, is_default,
COLUMNS(* EXCLUDE (loan_id, account_id, is_default, duration_bin))::DOUBLE
                  FROM {loan_feature_table}),
shares AS {account_category_shares}
SELECT is_default, feature, x FROM features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (account_id, is_default))))
UNION ALL
SELECT is_default, feature, coalesce(share, 0)
FROM (SELECT account_id, is_default, unnest((SELECT list(DISTINCT feature) FROM shares)) AS feature FROM features)
LEFT JOIN shares USING (account_id, feature)
