items AS (SELECT *, ${sums}, ${method} FROM measurements),
labelled AS (
    SELECT *, left(specification, length(specification) - length(cooking_method) - 3) AS base_name
    FROM items WHERE cooking_method IS NOT NULL
),
amounts AS (
    SELECT row_id, specification, cooking_method, measure, if(isfinite(raw), raw, NULL) AS amount
    FROM items UNPIVOT INCLUDE NULLS (raw FOR measure IN (${measures}))
)
