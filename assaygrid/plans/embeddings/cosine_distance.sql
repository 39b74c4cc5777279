WITH ${vectors}
SELECT text, distance FROM anchored WHERE model = 'enc-large'
