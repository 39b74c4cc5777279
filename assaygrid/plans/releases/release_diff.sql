WITH ${published},
pairs AS (
    SELECT site_id, release_no,
        lag(release_no) OVER (PARTITION BY site_id ORDER BY release_no) AS previous_release_no
    FROM readable WHERE kind = 'items' QUALIFY previous_release_no IS NOT NULL
),
sides AS (
    SELECT site_id, pairs.release_no, category, food, previous_release_no,
        list(total ORDER BY total) FILTER (item.release_no = previous_release_no) AS older,
        list(total ORDER BY total) FILTER (item.release_no = pairs.release_no) AS newer
    FROM pairs JOIN item_records AS item USING (site_id)
    WHERE item.release_no IN (pairs.release_no, previous_release_no)
    GROUP BY ALL
)
SELECT site_id, release_no, category, food, previous_release_no,
    CASE WHEN older IS NULL THEN 'added'
        WHEN newer IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    coalesce(len(older), 0) AS rows_before, coalesce(len(newer), 0) AS rows_after,
    list_avg(older) AS avg_total_before, list_avg(newer) AS avg_total_after
FROM sides WHERE older IS DISTINCT FROM newer
