WITH ${items}
SELECT row_id, specification, total,
    count(*) OVER peers AS peer_rows,
    avg(total) OVER peers AS peer_mean,
    (total - peer_mean) / stddev_samp(total) OVER peers AS peer_zscore
FROM items
WHERE specification IS NOT NULL
WINDOW peers AS (
    PARTITION BY specification
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY peer_rows >= 5 AND stddev_samp(total) OVER peers > 0.001 AND abs(peer_zscore) > 3
