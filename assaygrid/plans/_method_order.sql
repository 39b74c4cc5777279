row_number() OVER (ORDER BY lower(cooking_method), cooking_method) AS sort_no
