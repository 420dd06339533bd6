-- The first 50,000 records by tree id.
SELECT * FROM tree_inventory ORDER BY tree_id, row_no LIMIT 50000
