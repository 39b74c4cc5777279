WITH ${items}
SELECT ['both', 'category', 'method', 'all'][grouping(food, cooking_method) + 1] AS grain,
    food AS category, cooking_method, count(*) AS item_count, ${averages}
FROM labelled GROUP BY CUBE (food, cooking_method) HAVING count(*) > 0
