WITH ${items},
entries AS (
    FROM items UNPIVOT (
        amount FOR sort_column
        IN (${measures}, total, crosslinking_subtotal, noncrosslinking_subtotal)
    )
    WHERE isfinite(amount)
)
SELECT sort_column, sort_dir,
    row_number() OVER (
        PARTITION BY sort_column, sort_dir ORDER BY if(sort_dir = 'asc', amount, -amount), row_id
    )::INTEGER AS slot,
    row_id, specification, amount
FROM (SELECT *, unnest(['asc', 'desc']) AS sort_dir FROM entries)
QUALIFY slot <= 50
