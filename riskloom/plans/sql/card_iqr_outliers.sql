SELECT txn_id, feature, x AS feature_value, lower_fence, upper_fence, side FROM {_fenced_cells} WHERE side IS NOT NULL
