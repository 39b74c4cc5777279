WITH ${published},
listed AS (
    SELECT *,
        if(page_size IN (25, 50, 100, 200), page_size, 50) AS size,
        lower(CASE sort_field WHEN 'Category' THEN category WHEN 'Food' THEN food END) AS text_key,
        if(
            sort_field IN (SELECT heading FROM measure_catalog) OR regexp_full_match(
                sort_field,
                'Total(Percentile|Zscore)?|(Non)?Crosslinking(Subtotal|Percentile|Zscore)'
            ),
            try_cast(json_extract(record, '$."' || sort_field || '"')::VARCHAR AS DOUBLE),
            NULL
        ) AS number_key
    FROM (SELECT DISTINCT * FROM view_requests) JOIN item_records USING (export_id)
    WHERE contains(lower(coalesce(food, '')), lower(coalesce(search_text, '')))
),
${pages}
SELECT request_id, slot, record_no, category, food, total, total_percentile,
    matched_rows, total_rows
FROM pages
