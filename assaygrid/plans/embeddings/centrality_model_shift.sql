WITH ${vectors}
SELECT text, a.similarity AS large_similarity, b.similarity AS small_similarity,
    50.0 * (rank() OVER by_a + count(*) OVER by_a) / count(*) OVER () AS large_percentile,
    50.0 * (rank() OVER by_b + count(*) OVER by_b) / count(*) OVER () AS small_percentile
FROM anchored AS a JOIN anchored AS b USING (text)
WHERE a.model = 'enc-large' AND b.model = 'enc-small'
    AND a.anchor IS NOT NULL AND b.anchor IS NOT NULL
WINDOW by_a AS (ORDER BY a.similarity), by_b AS (ORDER BY b.similarity)
