WITH ${published},
listed AS (
    SELECT *, 10 AS size,
        if(sort_field = 'CookingMethod', lower(cooking_method), NULL) AS text_key,
        CASE sort_field
            WHEN 'Count' THEN item_count
            WHEN 'AvgTotal' THEN avg_total
            WHEN 'AvgCrosslinkingSubtotal' THEN avg_crosslinking_subtotal
            WHEN 'AvgNonCrosslinkingSubtotal' THEN avg_noncrosslinking_subtotal
        END AS number_key
    FROM (SELECT DISTINCT * FROM view_requests) JOIN summary_records USING (export_id)
),
${pages}
SELECT request_id, slot, cooking_method, item_count,
    avg_total, avg_crosslinking_subtotal, avg_noncrosslinking_subtotal, total_rows
FROM pages
