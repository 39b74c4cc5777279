WITH ${listing},
placed AS (SELECT *, row_number() OVER (ORDER BY lower(food), food, row_id) - 1 AS n FROM listing)
SELECT row_id, n // 50 AS page_no, (n % 50 + 1)::INTEGER AS slot, category, food FROM placed
