deciding AS (
    FROM measurement_changes WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected AS (
    SELECT row_id, change_id, study_id, food, specification, ${measures}
    FROM deciding WHERE kind = 'upsert'
    UNION ALL
    SELECT row_id, NULL, study_id, food, specification, ${measures}
    FROM measurements ANTI JOIN deciding USING (row_id)
)
