WITH ${items}
SELECT row_id, food AS category, specification AS food, base_name, cooking_method, total
FROM labelled
