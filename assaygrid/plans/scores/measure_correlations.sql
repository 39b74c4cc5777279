WITH ${items},
complete AS (FROM amounts QUALIFY count(amount) OVER (PARTITION BY row_id) = 9),
ranked AS (
    SELECT row_id, measure, measure_order, amount,
        (rank() OVER ordered + count(*) OVER ordered) / 2 AS mean_rank
    FROM complete JOIN measure_catalog USING (measure)
    WINDOW ordered AS (PARTITION BY measure ORDER BY amount)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS row_count,
    corr(a.amount, b.amount) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
FROM ranked AS a JOIN ranked AS b ON a.row_id = b.row_id AND a.measure_order < b.measure_order
GROUP BY ALL
