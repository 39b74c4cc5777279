WITH ${listing}
SELECT * FROM listing ORDER BY category, food, row_id LIMIT 50
