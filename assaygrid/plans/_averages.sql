avg(total) AS avg_total,
avg(crosslinking_subtotal) AS avg_crosslinking_subtotal,
avg(noncrosslinking_subtotal) AS avg_noncrosslinking_subtotal
