WITH ${published},
counted AS (
    SELECT site_id, release_no, cooking_method, count(*) AS size, avg(total) AS item_avg
    FROM (SELECT *, ${method} FROM (SELECT *, food AS specification FROM item_records))
    WHERE cooking_method IS NOT NULL GROUP BY ALL
),
stated AS (
    SELECT site_id, release_no, cooking_method, item_count AS stated_count, avg_total AS stated_avg,
        row_number() OVER (PARTITION BY export_id, cooking_method ORDER BY record_no) AS mention
    FROM summary_records WHERE cooking_method IS NOT NULL QUALIFY mention = 1
),
complete AS (SELECT site_id, release_no FROM readable GROUP BY ALL HAVING count(*) = 2)
SELECT site_id, release_no, cooking_method,
    coalesce(size, 0) AS item_count, item_avg, stated_count, stated_avg,
    CASE WHEN mention IS NULL THEN 'only_items'
        WHEN size IS NULL THEN 'only_summary'
        WHEN size IS DISTINCT FROM stated_count THEN 'count_differs'
        WHEN coalesce(abs(item_avg - stated_avg) > 0.0101, true) THEN 'mean_differs'
        ELSE 'ok' END AS status
FROM counted
FULL JOIN stated USING (site_id, release_no, cooking_method)
JOIN complete USING (site_id, release_no)
