WITH ${vectors}
SELECT min(distance) AS min_distance, max(distance) AS max_distance FROM scaled
