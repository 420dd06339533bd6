-- The record of each inventory row.
SELECT * EXCLUDE (update_id, modified_at, is_deleted) FROM tree_records WHERE row_no IS NOT NULL
