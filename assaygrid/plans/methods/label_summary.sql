WITH ${items}
SELECT cooking_method, ${method_order}, count(*) AS item_count, ${averages}
FROM labelled GROUP BY cooking_method
