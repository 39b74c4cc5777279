WITH ${grids}
SELECT source_id, table_index, row_index, heading, cell_text
FROM body_cells
ANTI JOIN (FROM headed WHERE ragged OR list_unique(header) < len(header))
    USING (source_id, table_index)
