WITH ${vectors}
SELECT text, centrality FROM scaled
