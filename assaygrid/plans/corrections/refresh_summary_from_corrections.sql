WITH ${corrected},
sides AS (
    SELECT false AS is_after, ${sums}, ${method} FROM measurements
    UNION ALL
    SELECT true, ${sums}, ${method} FROM corrected
)
SELECT cooking_method,
    count(*) FILTER (NOT is_after) AS count_before,
    count(*) FILTER (is_after) AS count_after,
    avg(total) FILTER (NOT is_after) AS avg_total_before,
    avg(total) FILTER (is_after) AS avg_total_after
FROM sides WHERE cooking_method IS NOT NULL GROUP BY cooking_method
