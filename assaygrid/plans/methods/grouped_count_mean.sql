WITH ${items}
SELECT study_id, cooking_method, count(*) AS item_count, ${averages} FROM labelled GROUP BY ALL
