WITH ${items}
SELECT row_id, specification, cooking_method FROM labelled
