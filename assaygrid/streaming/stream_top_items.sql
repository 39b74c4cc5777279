WITH ${items}
SELECT food AS category,
    row_number() OVER (PARTITION BY food ORDER BY total DESC, row_id)::INTEGER AS slot,
    row_id, specification, total
FROM items WHERE food IS NOT NULL QUALIFY slot <= 50
