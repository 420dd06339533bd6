-- Each inventory record with every zone that contains it.
SELECT row_no, tree_id, zone_feature_no, pruning_zone
FROM tree_inventory LEFT JOIN position_zones ON origin = 'inventory' AND id = row_no
