WITH ${items}
SELECT row_id, total, total_percentile FROM (SELECT row_id, ${scores} FROM items)
