WITH ${corrected}
SELECT row_id, change_id, food, specification, total FROM (SELECT *, ${sums} FROM corrected)
