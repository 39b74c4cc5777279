WITH ${vectors}
SELECT text, scaled_distance FROM scaled
