-- The Kolmogorov-Smirnov test per feature of the enclosing statement's samples(feature, label, x).
SELECT feature, ks_stat,
       CASE WHEN scaled < 0.05 THEN 1 ELSE
           2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2)) FOR k IN range(1, 200)]) END AS ks_p
FROM (
    SELECT feature, max(abs(below0 / nullif(n0, 0) - below1 / nullif(n1, 0))) AS ks_stat,
           ks_stat * sqrt(max(n0 * n1 / (n0 + n1))) AS scaled
    FROM (
        SELECT feature,
               sum(1 - label) OVER (PARTITION BY feature ORDER BY x) AS below0,
               sum(label) OVER (PARTITION BY feature ORDER BY x) AS below1,
               sum(1 - label) OVER (PARTITION BY feature) AS n0,
               sum(label) OVER (PARTITION BY feature) AS n1
        FROM samples
    )
    GROUP BY feature
)
