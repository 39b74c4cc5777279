SELECT row_id, study_id, food AS category, specification AS food FROM measurements
