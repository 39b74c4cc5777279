WITH ${vectors}
SELECT model, text, entry_id, len(embedding)::INTEGER AS dimensions,
    sqrt(list_dot_product(embedding, embedding)) AS vector_length, superseded
FROM vectors
