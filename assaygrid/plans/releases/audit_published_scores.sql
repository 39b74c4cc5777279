WITH ${published},
grouped AS (
    SELECT export_id, record_no, food, unnest([
        {
            measure_group: 'Total', stated_sum: total, stated_zscore: total_zscore,
            terms: [cml, cel, gold, g_h1, mold, mg_h2, mg_h1_3, pentosidine, argpyrimidine]
        },
        {
            measure_group: 'Crosslinking', stated_sum: crosslinking_subtotal,
            stated_zscore: crosslinking_zscore, terms: [gold, mold, pentosidine]
        },
        {
            measure_group: 'NonCrosslinking', stated_sum: noncrosslinking_subtotal,
            stated_zscore: noncrosslinking_zscore,
            terms: [cml, cel, g_h1, mg_h2, mg_h1_3, argpyrimidine]
        }
    ], max_depth := 2)
    FROM item_records
),
summed AS (
    SELECT *, len(terms) AS k,
        list_reduce(list_transform(terms, lambda x: if(isfinite(x), x, 0)), lambda a, b: a + b)
            AS computed_sum
    FROM grouped
),
spread AS (
    SELECT *, avg(computed_sum) OVER own AS m, stddev_samp(computed_sum) OVER own AS s
    FROM summed WINDOW own AS (PARTITION BY export_id, measure_group)
)
SELECT export_id, record_no, measure_group, food, stated_sum, computed_sum,
    coalesce(abs(stated_sum - computed_sum) > 0.0051 * (1 + k), true) AS sum_differs,
    stated_zscore,
    if(s >= 1e-6, (computed_sum - m) / s, NULL) AS computed_zscore,
    computed_zscore IS NOT NULL AND coalesce(
        abs(stated_zscore - computed_zscore) > 0.0051 * (1 + 2 * k * (1 + abs(stated_zscore)) / s),
        true
    ) AS zscore_differs
FROM spread
