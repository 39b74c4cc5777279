WITH ${listing}
SELECT *, row_number() OVER (ORDER BY total DESC, row_id) AS sort_no FROM listing
