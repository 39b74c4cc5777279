WITH ${listing}
SELECT *, row_number() OVER (ORDER BY category, food, row_id) AS sort_no FROM listing
