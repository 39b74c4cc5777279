WITH ${items}
SELECT cooking_method, measure, crosslinking,
    count(amount) AS present_rows,
    avg(amount) AS mean_amount,
    coalesce(sum(amount), 0)
        / nullif(sum(sum(amount)) OVER (PARTITION BY cooking_method), 0) AS share
FROM amounts JOIN measure_catalog USING (measure)
WHERE cooking_method IS NOT NULL
GROUP BY cooking_method, measure, crosslinking
