WITH ${items},
sums AS (
    SELECT row_id,
        coalesce(sum(amount ORDER BY measure_order) FILTER (crosslinking), 0) AS subtotal,
        coalesce(sum(amount ORDER BY measure_order) FILTER (crosslinking <> presumed), 0)
            AS flipped_subtotal
    FROM amounts JOIN measure_catalog USING (measure)
    GROUP BY row_id
)
SELECT *,
    50.0 * (rank() OVER given + count(*) OVER given) / count(*) OVER () AS subtotal_percentile,
    50.0 * (rank() OVER flipped + count(*) OVER flipped) / count(*) OVER () AS flipped_percentile
FROM sums
WINDOW given AS (ORDER BY subtotal), flipped AS (ORDER BY flipped_subtotal)
