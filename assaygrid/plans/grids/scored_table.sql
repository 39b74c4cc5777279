WITH ${grids},
amounts AS (
    PIVOT measure_cells ON measure IN (${measures})
    USING first(parsed) GROUP BY source_id, row_index
),
pool AS (
    SELECT *, ${sums},
        cells[list_position(header, 'Food')] AS category,
        cells[list_position(header, 'Specification')] AS food
    FROM headed JOIN amounts USING (source_id, row_index) JOIN verdicts USING (source_id)
    WHERE table_index = 0 AND status = 'sound'
)
SELECT source_id, row_index,
    row_number() OVER (ORDER BY category, food, source_id, row_index) AS sort_no,
    category, food, ${scores}, ${finite_measures}
FROM pool
