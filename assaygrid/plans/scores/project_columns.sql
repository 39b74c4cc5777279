SELECT row_id, food, specification, ${sums}, ${finite_measures} FROM measurements
