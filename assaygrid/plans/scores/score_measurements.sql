WITH ${items}
SELECT row_id,
    row_number() OVER (ORDER BY items.food, specification, row_id) AS sort_no,
    items.food AS category, specification AS food, ${scores}, ${finite_measures}
FROM items
