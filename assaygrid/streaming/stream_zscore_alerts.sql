WITH ${items},
baselines AS (
    SELECT specification, count(*) AS baseline_rows,
        avg(total) AS mean, stddev_samp(total) AS deviation
    FROM items GROUP BY specification
),
upserts AS (SELECT DISTINCT *, ${sums} FROM measurement_changes WHERE kind = 'upsert')
SELECT change_id, row_id, specification, total, baseline_rows, (total - mean) / deviation AS zscore
FROM upserts JOIN baselines USING (specification)
WHERE baseline_rows >= 5 AND deviation > 0.001 AND abs(zscore) > 3
