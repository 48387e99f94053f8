SELECT feature, (SELECT count(*) FROM card_txn) - n AS n_missing, mean, std, median, cohens_d, effect_size, ks_stat,
       d_rank,
       coalesce(ks_p < 0.001, false) AS significant, r AS label_r, outlier_pct, enrichment
FROM {card_discrimination_report}
JOIN {card_numeric_describe} USING (feature)
JOIN {card_target_correlation} USING (feature)
LEFT JOIN {card_outlier_enrichment} USING (feature)
