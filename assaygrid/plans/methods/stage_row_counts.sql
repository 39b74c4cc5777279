WITH ${items}
SELECT study_id,
    count(*) AS rows_read,
    count(nullif(specification, '')) AS rows_named,
    count(cooking_method) AS rows_labelled,
    rows_read - rows_labelled AS rows_dropped,
    count(*) FILTER (list_filter([${measures}], lambda x: isfinite(x)) = []) AS rows_without_values,
    count(DISTINCT nullif(specification, '')) AS distinct_names
FROM items GROUP BY study_id
