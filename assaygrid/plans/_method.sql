(
    SELECT arg_min(cooking_method, match_order) FROM cooking_methods
    WHERE ends_with(specification, ' (' || cooking_method || ')')
) AS cooking_method
