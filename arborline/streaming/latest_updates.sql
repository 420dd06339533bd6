-- Each edited tree's latest update.
SELECT tree_id, update_id, modified_at, is_deleted, species_id, name_botanical, name_common, height_min, height_max,
    dbh_min, dbh_max, district, latitude, longitude, address, street, location_description
FROM tree_updates WHERE modified_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY modified_at DESC, update_id DESC) = 1
