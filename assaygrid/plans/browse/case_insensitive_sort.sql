WITH ${listing}
SELECT food, count(*) AS row_count, row_number() OVER (ORDER BY lower(food), food) AS sort_no
FROM listing GROUP BY food
