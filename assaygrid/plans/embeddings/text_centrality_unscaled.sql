WITH ${vectors},
distances AS (
    SELECT text, origin, list_cosine_distance(
        embedding, (SELECT embedding FROM small_vectors WHERE text = 'Food')
    ) AS distance
    FROM small_vectors JOIN names USING (text)
)
SELECT *, distance <= 1 AS in_range, if(in_range, (1 - distance) * 100, NULL) AS centrality
FROM distances
