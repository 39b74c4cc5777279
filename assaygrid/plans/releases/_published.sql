pieces AS (
    SELECT export_id, site_id, release_no, kind,
        coalesce(try(json_type(body)) = 'ARRAY', false) AS is_array,
        if(
            is_array,
            try(json_extract(body, '$[*]')::VARCHAR[]),
            list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '\S'))
        ) AS records
    FROM published_files
),
readable AS MATERIALIZED (
    FROM pieces
    WHERE (is_array OR len(records) > 0) AND 0 = len(list_filter(
        records, lambda record: NOT (json_valid(record) AND regexp_matches(record, '^\s*\{'))
    ))
),
records AS MATERIALIZED (
    SELECT export_id, site_id, release_no, kind, len(records) AS total_rows,
        generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM readable
),
item_records AS (
    SELECT *,
        if(json_type(record, 'Category') = 'VARCHAR', record ->> 'Category', NULL) AS category,
        if(json_type(record, 'Food') = 'VARCHAR', record ->> 'Food', NULL) AS food,
        try_cast(json_extract(record, 'Total')::VARCHAR AS DOUBLE) AS total,
        try_cast(json_extract(record, 'TotalPercentile')::VARCHAR AS DOUBLE) AS total_percentile,
        try_cast(json_extract(record, 'TotalZscore')::VARCHAR AS DOUBLE) AS total_zscore,
        try_cast(json_extract(record, 'CrosslinkingSubtotal')::VARCHAR AS DOUBLE)
            AS crosslinking_subtotal,
        try_cast(json_extract(record, 'CrosslinkingPercentile')::VARCHAR AS DOUBLE)
            AS crosslinking_percentile,
        try_cast(json_extract(record, 'CrosslinkingZscore')::VARCHAR AS DOUBLE)
            AS crosslinking_zscore,
        try_cast(json_extract(record, 'NonCrosslinkingSubtotal')::VARCHAR AS DOUBLE)
            AS noncrosslinking_subtotal,
        try_cast(json_extract(record, 'NonCrosslinkingPercentile')::VARCHAR AS DOUBLE)
            AS noncrosslinking_percentile,
        try_cast(json_extract(record, 'NonCrosslinkingZscore')::VARCHAR AS DOUBLE)
            AS noncrosslinking_zscore,
        try_cast(json_extract(record, 'CML')::VARCHAR AS DOUBLE) AS cml,
        try_cast(json_extract(record, 'CEL')::VARCHAR AS DOUBLE) AS cel,
        try_cast(json_extract(record, 'GOLD')::VARCHAR AS DOUBLE) AS gold,
        try_cast(json_extract(record, 'G-H1')::VARCHAR AS DOUBLE) AS g_h1,
        try_cast(json_extract(record, 'MOLD')::VARCHAR AS DOUBLE) AS mold,
        try_cast(json_extract(record, 'MG-H2')::VARCHAR AS DOUBLE) AS mg_h2,
        try_cast(json_extract(record, 'MG-H1/3')::VARCHAR AS DOUBLE) AS mg_h1_3,
        try_cast(json_extract(record, 'Pentosidine')::VARCHAR AS DOUBLE) AS pentosidine,
        try_cast(json_extract(record, 'Argpyrimidine')::VARCHAR AS DOUBLE) AS argpyrimidine
    FROM records WHERE kind = 'items'
),
summary_records AS (
    SELECT *,
        if(json_type(record, 'CookingMethod') = 'VARCHAR', record ->> 'CookingMethod', NULL)
            AS cooking_method,
        if(json_type(record, 'Count') LIKE '%INT', record ->> 'Count', NULL)::BIGINT AS item_count,
        try_cast(json_extract(record, 'AvgTotal')::VARCHAR AS DOUBLE) AS avg_total,
        try_cast(json_extract(record, 'AvgCrosslinkingSubtotal')::VARCHAR AS DOUBLE)
            AS avg_crosslinking_subtotal,
        try_cast(json_extract(record, 'AvgNonCrosslinkingSubtotal')::VARCHAR AS DOUBLE)
            AS avg_noncrosslinking_subtotal
    FROM records WHERE kind = 'summary'
)
