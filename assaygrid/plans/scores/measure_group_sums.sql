WITH ${items}
SELECT row_id,
    coalesce(sum(amount), 0) AS total,
    coalesce(sum(amount) FILTER (crosslinking), 0) AS crosslinking_subtotal,
    coalesce(sum(amount) FILTER (NOT crosslinking), 0) AS noncrosslinking_subtotal,
    (count(*) - count(amount))::INTEGER AS missing_measures
FROM amounts JOIN measure_catalog USING (measure)
GROUP BY row_id
