stripped AS (
    SELECT DISTINCT source_id, table_index, row_index, cells AS raw_cells,
        list_transform(coalesce(cells, []), lambda cell: regexp_replace(
            coalesce(cell, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        )) AS cells
    FROM grid_rows
),
headed AS (
    SELECT body.*, head.cells AS header, len(body.cells) <> len(head.cells) AS ragged
    FROM stripped AS body
    LEFT JOIN (FROM stripped WHERE row_index = 0) AS head USING (source_id, table_index)
),
body_cells AS (
    SELECT source_id, table_index, row_index,
        (generate_subscripts(cells, 1) - 1)::INTEGER AS column_index,
        unnest(header) AS heading, unnest(cells) AS cell_text
    FROM headed WHERE row_index <> 0 AND NOT ragged
),
measure_cells AS (
    SELECT body_cells.*, measure, try_cast(cell_text AS DOUBLE) AS parsed,
        regexp_full_match(
            cell_text, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))'
        ) AS is_number
    FROM body_cells JOIN measure_catalog USING (heading) WHERE table_index = 0
),
findings AS (
    SELECT source_id, header,
        count(*) FILTER (row_index <> 0) AS body_rows,
        sum(ragged::INTEGER)::BIGINT AS ragged_rows,
        11 - len(list_intersect(
            header, (SELECT list(heading) || ['Food', 'Specification'] FROM measure_catalog)
        ))::INTEGER AS missing_columns,
        if(header IS NULL, NULL, (
            SELECT count(*) FROM measure_cells AS cell
            WHERE cell.source_id = headed.source_id AND NOT is_number
        )) AS bad_cells
    FROM headed WHERE table_index = 0 GROUP BY source_id, header
),
verdicts AS (
    SELECT source_id,
        CASE WHEN body_rows IS NULL THEN 'no_table'
            WHEN header IS NULL THEN 'no_header'
            WHEN list_unique(header) < len(header) THEN 'duplicate_header'
            WHEN missing_columns > 0 THEN 'missing_column'
            WHEN ragged_rows > 0 THEN 'ragged_row'
            WHEN bad_cells > 0 THEN 'bad_number'
            ELSE 'sound' END AS status,
        coalesce(body_rows, 0) AS body_rows, missing_columns, ragged_rows, bad_cells
    FROM (SELECT DISTINCT source_id FROM grid_rows) LEFT JOIN findings USING (source_id)
)
