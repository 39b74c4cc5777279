WITH ${grids},
cells AS (
    SELECT source_id, table_index, row_index,
        (generate_subscripts(cells, 1) - 1)::INTEGER AS column_index,
        unnest(cells) AS cell_text, unnest(raw_cells) AS raw_text
    FROM stripped
)
SELECT * EXCLUDE (raw_text), coalesce(raw_text <> cell_text, false) AS padded FROM cells
