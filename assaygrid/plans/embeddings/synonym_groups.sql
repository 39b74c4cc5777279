WITH RECURSIVE ${vectors},
named AS (FROM large_vectors SEMI JOIN names USING (text)),
links AS MATERIALIZED (
    SELECT a.text AS here, b.text AS there FROM named AS a, named AS b
    WHERE list_cosine_similarity(a.embedding, b.embedding) >= 0.98
),
reached (specification, text) AS (
    SELECT text, text FROM names
    UNION
    SELECT specification, there FROM reached JOIN links ON text = here
)
SELECT specification, first(text ORDER BY row_count DESC, text) AS group_name,
    count(*) AS group_names, sum(row_count)::BIGINT AS group_rows
FROM reached JOIN names USING (text) GROUP BY specification
