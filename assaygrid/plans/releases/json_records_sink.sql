SELECT row_id, food AS category, specification AS food,
    round(try_cast(${each_measure}::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE AS "\1"
FROM measurements
