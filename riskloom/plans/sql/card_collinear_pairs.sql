WITH best AS (SELECT feature, d_rank FROM {card_discrimination_report} WHERE d_rank <= 10)
SELECT feature_a, feature_b, a.d_rank AS rank_a, b.d_rank AS rank_b, r
FROM {card_correlation_matrix} JOIN best a ON a.feature = feature_a JOIN best b ON b.feature = feature_b
WHERE a.d_rank < b.d_rank AND abs(r) > 0.5
