WITH ${vectors}
SELECT text, 'enc-small' AS model, ${components}
FROM small_vectors JOIN names USING (text) WHERE origin = 'new'
