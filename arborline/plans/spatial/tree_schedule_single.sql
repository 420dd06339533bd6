-- The schedule of each current tree.
SELECT * EXCLUDE (origin, id) FROM position_schedules
WHERE origin = 'inventory' AND id IN (SELECT row_no FROM current_trees)
