-- The last record of each tree id.
SELECT * FROM tree_inventory QUALIFY row_no = max(row_no) OVER (PARTITION BY tree_id)
