${items},
listing AS (SELECT row_id, food AS category, specification AS food, total FROM items)
