(distance - min(distance) OVER ())
    / coalesce(nullif(max(distance) OVER () - min(distance) OVER (), 0), 1)
