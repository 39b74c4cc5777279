WITH searches AS (SELECT DISTINCT search_text FROM view_requests WHERE search_text IS NOT NULL),
names AS (
    SELECT specification, lower(coalesce(specification, '')) AS folded,
        count(*) AS size, min(row_id) AS first_row_id
    FROM measurements GROUP BY specification
)
SELECT search_text, coalesce(sum(size), 0)::BIGINT AS matched_rows,
    count(specification) AS matched_names, min(first_row_id) AS first_row_id,
    (SELECT count(*) FROM measurements) AS total_rows
FROM searches LEFT JOIN names ON contains(folded, lower(search_text))
GROUP BY search_text
