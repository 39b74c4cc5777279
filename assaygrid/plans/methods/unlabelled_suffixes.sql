WITH ${items},
endings AS (
    SELECT lower(regexp_extract(specification, '\(([^()]*)\) *$', 1)) AS suffix,
        count(*) AS item_count,
        count(DISTINCT specification) AS distinct_names,
        avg(total) AS avg_total
    FROM items
    WHERE cooking_method IS NULL AND regexp_matches(specification, '\([^()]*\) *$')
    GROUP BY ALL
)
SELECT *, suffix IN (SELECT lower(cooking_method) FROM cooking_methods) AS in_vocabulary
FROM endings
