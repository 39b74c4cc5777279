WITH ${vectors}
SELECT text, origin, ${components} FROM small_vectors
