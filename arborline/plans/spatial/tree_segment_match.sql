-- Each inventory record's segment.
SELECT id AS row_no, tree_id, layer, segment, match_precision FROM position_segments WHERE origin = 'inventory'
