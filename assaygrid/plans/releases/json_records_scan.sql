WITH ${published}
SELECT * EXCLUDE (site_id, release_no, kind, total_rows, record) FROM item_records
