WITH ${items}
SELECT cooking_method, count(*) AS item_count, min(total) AS min_total,
    quantile_cont(total, 0.25) AS p25, quantile_cont(total, 0.5) AS p50,
    quantile_cont(total, 0.75) AS p75, quantile_cont(total, 0.95) AS p95,
    max(total) AS max_total
FROM labelled GROUP BY cooking_method
