WITH ${vectors}
SELECT model, count(text) AS cached_names,
    (SELECT count(*) FROM names) - cached_names AS missing_names,
    min(distance) AS min_distance, max(distance) AS max_distance,
    count(*) FILTER (distance > 1) AS out_of_range,
    out_of_range = 0 AND model IN (SELECT model FROM vectors WHERE text = 'Food') AS passed
FROM (VALUES ('enc-large'), ('enc-small')) AS models (model) LEFT JOIN anchored USING (model)
GROUP BY model
