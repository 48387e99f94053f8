SELECT feature, min_value, max_value, std, kept, mean_good, mean_default, cohens_d, effect_size, ks_stat, d_rank
FROM {loan_feature_selection}
LEFT JOIN {loan_discrimination_report} USING (feature)
