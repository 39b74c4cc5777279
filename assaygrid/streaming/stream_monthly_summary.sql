WITH ${items}
SELECT date_trunc('month', reported_at)::DATE AS month_start, cooking_method,
    count(*) AS item_count,
    count(*) FILTER (date_diff('month', reported_at, received_at) > 0) AS late_rows,
    avg(total) AS avg_total, max(total) AS max_total
FROM labelled WHERE reported_at IS NOT NULL GROUP BY ALL
