WITH ${published}
SELECT request_id,
    (
        SELECT count(*) FROM item_records
        WHERE item_records.export_id = readable.export_id
            AND contains(lower(coalesce(food, '')), lower(coalesce(search_text, '')))
    ) AS matched_rows,
    len(records) AS total_rows
FROM (SELECT DISTINCT * FROM view_requests) JOIN readable USING (export_id)
WHERE kind = 'items'
