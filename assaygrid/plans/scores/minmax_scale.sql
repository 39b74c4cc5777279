WITH ${items},
scaled AS (
    SELECT row_id, measure,
        (amount - min(amount) OVER whole)
            / coalesce(nullif(max(amount) OVER whole - min(amount) OVER whole, 0), 1) AS amount
    FROM amounts WINDOW whole AS (PARTITION BY measure)
)
PIVOT scaled ON measure IN (${measures}) USING first(amount) GROUP BY row_id
