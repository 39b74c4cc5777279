WITH ${vectors}
SELECT text, row_count, ${components} FROM (SELECT *, ${digest} AS embedding FROM names)
