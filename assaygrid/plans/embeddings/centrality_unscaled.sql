WITH ${vectors}
SELECT text, distance, distance <= 1 AS in_range,
    if(in_range, (1 - distance) * 100, NULL) AS centrality
FROM scaled
