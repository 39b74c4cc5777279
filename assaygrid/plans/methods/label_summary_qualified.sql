WITH matched AS (
    SELECT specification, ${sums},
        (
            SELECT arg_min(cooking_method, match_order) FROM cooking_methods
            WHERE ends_with(specification, ' (' || cooking_method || ')')
                OR ends_with(specification, ' ' || cooking_method || ')')
        ) AS cooking_method
    FROM measurements
)
SELECT cooking_method, ${method_order}, count(*) AS item_count,
    count(*) FILTER (NOT ends_with(specification, ' (' || cooking_method || ')'))
        AS recovered_count,
    ${averages}
FROM matched WHERE cooking_method IS NOT NULL GROUP BY cooking_method
