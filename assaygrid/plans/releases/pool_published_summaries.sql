WITH ${published},
used AS (
    SELECT *, item_count AS weight FROM summary_records
    WHERE export_id IN (
            SELECT arg_max(export_id, release_no) FROM readable
            WHERE kind = 'summary' GROUP BY site_id
        )
        AND cooking_method IS NOT NULL AND item_count > 0 AND COLUMNS('^avg_') IS NOT NULL
)
SELECT cooking_method, ${method_order}, count(DISTINCT site_id) AS site_count,
    sum(weight)::BIGINT AS item_count,
    sum(weight * COLUMNS('^(avg_.*)')) / sum(weight) AS "\1"
FROM used GROUP BY cooking_method
