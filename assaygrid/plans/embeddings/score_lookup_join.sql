WITH ${vectors}
SELECT row_id, specification, centrality AS food_centrality
FROM measurements LEFT JOIN scaled ON specification = text
