-- The position and layer of every inventory record and every update.
SELECT origin, id, tree_id, latitude, longitude, <<geohash>> AS geohash,
    if(lower(location_description) = 'median', 'median', 'street') AS layer
FROM (
    SELECT 'inventory' AS origin, row_no AS id, tree_id, latitude, longitude, location_description FROM tree_inventory
    UNION
    SELECT 'update', update_id, tree_id, latitude, longitude, location_description
    FROM tree_updates WHERE NOT is_deleted
)
