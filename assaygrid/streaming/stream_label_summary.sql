WITH ${items}
SELECT cooking_method, count(*) AS item_count, ${averages} FROM labelled GROUP BY cooking_method
