WITH ${vectors},
compared AS (
    SELECT asked.text AS search_text, item.text AS specification, avg_total,
        list_cosine_similarity(asked.embedding, item.embedding) AS similarity
    FROM large_vectors AS asked, (FROM names JOIN large_vectors USING (text)) AS item
    WHERE asked.text IN (SELECT search_text FROM view_requests)
)
SELECT search_text,
    row_number() OVER (
        PARTITION BY search_text ORDER BY similarity DESC, specification
    )::INTEGER AS slot,
    specification, similarity, avg_total
FROM compared QUALIFY slot <= 10
