CASE WHEN isfinite(${each_measure}) THEN ${each_measure} END AS "\1"
