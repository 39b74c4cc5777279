total,
50.0 * (rank() OVER (ORDER BY total) + count(*) OVER (ORDER BY total))
    / count(*) OVER () AS total_percentile,
(total - avg(total) OVER ()) / nullif(stddev_samp(total) OVER (), 0) AS total_zscore,
crosslinking_subtotal,
50.0 * (rank() OVER (ORDER BY crosslinking_subtotal)
    + count(*) OVER (ORDER BY crosslinking_subtotal)) / count(*) OVER () AS crosslinking_percentile,
(crosslinking_subtotal - avg(crosslinking_subtotal) OVER ())
    / nullif(stddev_samp(crosslinking_subtotal) OVER (), 0) AS crosslinking_zscore,
noncrosslinking_subtotal,
50.0 * (rank() OVER (ORDER BY noncrosslinking_subtotal)
    + count(*) OVER (ORDER BY noncrosslinking_subtotal))
    / count(*) OVER () AS noncrosslinking_percentile,
(noncrosslinking_subtotal - avg(noncrosslinking_subtotal) OVER ())
    / nullif(stddev_samp(noncrosslinking_subtotal) OVER (), 0) AS noncrosslinking_zscore
