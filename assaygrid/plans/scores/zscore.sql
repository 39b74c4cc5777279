WITH ${items}
SELECT row_id, total, total_zscore FROM (SELECT row_id, ${scores} FROM items)
