WITH searches AS (
    SELECT DISTINCT search_text,
        list_transform(
            regexp_extract_all(search_text, '"[^"]+"|[^ ]+'),
            lambda term: lower(replace(term, '"', ''))
        ) AS terms
    FROM view_requests WHERE search_text IS NOT NULL
),
texts AS (
    SELECT lower(coalesce(food, '')) AS category, lower(coalesce(specification, '')) AS item,
        lower(coalesce(note, '')) AS remark, count(*) AS size, min(row_id) AS first_row_id
    FROM measurements GROUP BY ALL
)
SELECT search_text, coalesce(sum(size), 0)::BIGINT AS matched_rows,
    min(first_row_id) AS first_row_id, (SELECT count(*) FROM measurements) AS total_rows
FROM searches
LEFT JOIN texts ON 0 = len(list_filter(
    terms,
    lambda term: NOT (contains(category, term) OR contains(item, term) OR contains(remark, term))
))
GROUP BY search_text
