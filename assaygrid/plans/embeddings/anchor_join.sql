WITH ${vectors}
SELECT text,
    sqrt(list_dot_product(embedding, embedding)) AS vector_length,
    sqrt(list_dot_product(anchor, anchor)) AS anchor_length,
    list_dot_product(embedding, anchor) AS dot_product
FROM anchored WHERE model = 'enc-large' AND anchor IS NOT NULL
