placed AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS matched_rows,
        row_number() OVER (
            PARTITION BY request_id
            ORDER BY if(sort_dir = 'asc', number_key, -number_key) NULLS LAST,
                if(sort_dir = 'desc', text_key, NULL) DESC NULLS LAST,
                text_key NULLS LAST,
                record_no
        ) - greatest(coalesce(page_no, 0), 0)::BIGINT * size AS place
    FROM listed
),
pages AS (SELECT *, place::INTEGER AS slot FROM placed WHERE place BETWEEN 1 AND size)
