WITH ${corrected}
SELECT row_id, change_id, study_id, food, specification, ${finite_measures} FROM corrected
