WITH ${vectors}
SELECT row_id,
    row_number() OVER (
        ORDER BY centrality DESC NULLS LAST, items.food, specification, row_id
    ) AS sort_no,
    items.food AS category, specification AS food, total, centrality AS food_centrality
FROM items LEFT JOIN scaled ON specification = text
