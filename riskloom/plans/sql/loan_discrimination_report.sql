WITH cells AS {_loan_cells},
samples AS (SELECT feature, is_default AS label, round(x, 6) AS x FROM cells),
effects AS (
    SELECT feature, avg(x) FILTER (is_default = 0) AS mean_good, avg(x) FILTER (is_default = 1) AS mean_default,
           mean_default - mean_good AS diff, 100 * diff / (mean_good + 1e-8) AS diff_pct,
           abs(diff) / (sqrt((var_pop(x) FILTER (is_default = 0) + var_pop(x) FILTER (is_default = 1)) / 2) + 1e-8)
               AS cohens_d
    FROM cells
    GROUP BY feature
    HAVING sum(1 - is_default) >= 10 AND sum(is_default) >= 5
)
SELECT *,
       CASE WHEN cohens_d >= 0.8 THEN 'Large' WHEN cohens_d >= 0.5 THEN 'Medium'
            WHEN cohens_d >= 0.2 THEN 'Small' ELSE 'Negligible' END AS effect_size,
       row_number() OVER (ORDER BY round(cohens_d, 9) DESC, feature)::INT AS d_rank,
       d_rank <= 15 AND cohens_d >= 0.2 AS is_top
FROM effects JOIN {_distribution_gaps} USING (feature)
