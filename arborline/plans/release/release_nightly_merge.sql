-- The record of each tree's latest state, unless that is a delete.
SELECT * EXCLUDE (row_no, modified_at, is_deleted) FROM tree_records WHERE row_no IS NOT NULL OR modified_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY modified_at DESC NULLS LAST, update_id DESC, row_no DESC) = 1
    AND is_deleted IS NOT TRUE
