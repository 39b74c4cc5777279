WITH ${items},
forms AS (
    SELECT base_name, cooking_method, count(*) AS size, avg(total) AS mean
    FROM labelled GROUP BY ALL
)
SELECT base_name, cooked.cooking_method, cooked.size AS cooked_rows, uncooked.size AS raw_rows,
    cooked.mean AS cooked_mean, uncooked.mean AS raw_mean,
    if(raw_mean > 0, cooked_mean / raw_mean, NULL) AS ratio,
    (
        SELECT 1 + count(*) FROM forms AS other
        WHERE other.base_name = cooked.base_name
            AND other.cooking_method <> 'raw' AND other.mean < cooked.mean - 1e-9
    )::INTEGER AS method_rank
FROM forms AS cooked JOIN forms AS uncooked USING (base_name)
WHERE cooked.cooking_method <> 'raw' AND uncooked.cooking_method = 'raw'
