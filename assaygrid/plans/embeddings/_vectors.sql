${items},
names AS (
    SELECT specification AS text, count(*) AS row_count, avg(total) AS avg_total
    FROM items WHERE specification IS NOT NULL GROUP BY specification
),
vectors AS MATERIALIZED (
    SELECT model, text, max(entry_id) AS entry_id, arg_max(embedding, entry_id) AS embedding,
        count(*) - 1 AS superseded
    FROM embedding_cache
    WHERE text IS NOT NULL
        AND len(embedding)
            = CASE model WHEN 'enc-large' THEN 64 WHEN 'enc-small' THEN 8 ELSE len(embedding) END
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    GROUP BY model, text
),
large_vectors AS (SELECT text, embedding FROM vectors WHERE model = 'enc-large'),
small_vectors AS (
    SELECT text, if(cached.embedding IS NULL, 'new', 'cache') AS origin,
        coalesce(cached.embedding, ${digest}) AS embedding
    FROM (SELECT text FROM names UNION SELECT 'Food')
    LEFT JOIN (FROM vectors WHERE model = 'enc-small') AS cached USING (text)
),
anchored AS (
    SELECT model, text, embedding, anchor,
        list_cosine_similarity(embedding, anchor) AS similarity, 1 - similarity AS distance
    FROM vectors JOIN names USING (text)
    LEFT JOIN (SELECT model, embedding AS anchor FROM vectors WHERE text = 'Food') USING (model)
),
scaled AS (
    SELECT text, distance, ${scaled_distance} AS scaled_distance,
        100 * (1 - scaled_distance) AS centrality
    FROM anchored WHERE model = 'enc-large' AND anchor IS NOT NULL
)
