WITH ${grids}
SELECT source_id, row_index, column_index, heading, cell_text,
    CASE WHEN NOT is_number THEN 'malformed'
        WHEN isfinite(parsed) THEN 'ok'
        ELSE 'missing' END AS status,
    if(status = 'ok', parsed, NULL) AS amount
FROM measure_cells
