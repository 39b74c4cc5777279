WITH ${vectors}
SELECT text, row_count FROM names
