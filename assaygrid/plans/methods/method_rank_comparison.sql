WITH ${items},
sizes AS (SELECT cooking_method, count(*) AS size FROM labelled GROUP BY ALL),
pooled AS (
    SELECT a.cooking_method AS method_a, b.cooking_method AS method_b,
        a.size AS rows_a, b.size AS rows_b, labelled.cooking_method,
        (rank() OVER ordered + count(*) OVER ordered) / 2 AS mean_rank
    FROM sizes AS a
    JOIN sizes AS b ON a.cooking_method <> b.cooking_method
    JOIN labelled ON labelled.cooking_method IN (a.cooking_method, b.cooking_method)
    WINDOW ordered AS (PARTITION BY a.cooking_method, b.cooking_method ORDER BY total)
)
SELECT method_a, method_b, rows_a, rows_b,
    (sum(mean_rank) - rows_a * (rows_a + 1) / 2) / rows_a / rows_b AS chance_higher
FROM pooled WHERE cooking_method = method_a
GROUP BY method_a, method_b, rows_a, rows_b
