WITH ${items},
scored AS (
    SELECT row_id, measure,
        if(amount IS NULL, NULL, 50.0 * (rank() OVER ordered + count(amount) OVER ordered))
            / count(amount) OVER whole AS percentile,
        (amount - avg(amount) OVER whole) / nullif(stddev_samp(amount) OVER whole, 0) AS zscore
    FROM amounts
    WINDOW whole AS (PARTITION BY measure), ordered AS (PARTITION BY measure ORDER BY amount)
)
PIVOT scored ON measure IN (${measures})
USING first(percentile) AS percentile, first(zscore) AS zscore
GROUP BY row_id
