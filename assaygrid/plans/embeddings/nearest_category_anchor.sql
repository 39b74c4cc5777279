WITH ${vectors},
nearest AS (
    SELECT item.text AS specification, category.text AS nearest_category,
        list_cosine_similarity(item.embedding, category.embedding) AS similarity
    FROM large_vectors AS item, large_vectors AS category
    WHERE category.text IN (SELECT food FROM measurements)
    QUALIFY row_number() OVER (PARTITION BY item.text ORDER BY similarity DESC, category.text) = 1
)
SELECT specification, nearest_category, similarity, count(*) AS row_count,
    count(*) FILTER (food <> nearest_category) AS disagreeing_rows
FROM measurements JOIN nearest USING (specification) GROUP BY ALL
