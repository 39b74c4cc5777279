WITH ${items}
SELECT row_id, food AS category, total,
    count(*) OVER whole AS category_rows,
    50.0 * (rank() OVER ordered + count(*) OVER ordered) / category_rows AS category_percentile,
    (total - avg(total) OVER whole) / nullif(stddev_samp(total) OVER whole, 0) AS category_zscore
FROM items
WINDOW whole AS (PARTITION BY food), ordered AS (PARTITION BY food ORDER BY total)
