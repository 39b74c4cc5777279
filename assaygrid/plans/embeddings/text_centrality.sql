WITH ${vectors},
distances AS (
    SELECT text, list_cosine_distance(
        embedding, (SELECT embedding FROM small_vectors WHERE text = 'Food')
    ) AS distance
    FROM small_vectors JOIN names USING (text)
),
scored AS (SELECT *, 100 * (1 - ${scaled_distance}) AS centrality FROM distances)
SELECT *, row_number() OVER (ORDER BY centrality DESC, text) AS sort_no FROM scored
