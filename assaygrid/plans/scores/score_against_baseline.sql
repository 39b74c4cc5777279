WITH ${items},
submitted AS (
    SELECT DISTINCT change_id, row_id, ${sums} FROM measurement_changes WHERE kind = 'upsert'
)
SELECT change_id, row_id, total,
    (
        SELECT 100 * (count_if(items.total < submitted.total)
            + count_if(items.total = submitted.total) / 2 + 1) / (count(*) + 1)
        FROM items
    ) AS total_percentile,
    (total - (SELECT avg(total) FROM items))
        / (SELECT nullif(stddev_samp(total), 0) FROM items) AS total_zscore
FROM submitted
