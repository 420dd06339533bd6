-- The published record made from each inventory row and each update.
WITH sources AS (SELECT * FROM tree_inventory UNION ALL BY NAME SELECT DISTINCT * FROM tree_updates),
entries AS (SELECT * FROM heritage_trees QUALIFY row_no = max(row_no) OVER (PARTITION BY tree_id))
SELECT tree.row_no, tree.tree_id, species.species_id,
    coalesce(name_botanical, '') AS name_botanical, coalesce(name_common, '') AS name_common,
    coalesce(nullif(family_botanical_name, ''), 'Unknown') AS family_name_botanical,
    coalesce(nullif(family_common_name, ''), 'Unknown') AS family_name_common,
    coalesce(height_min, -1) AS height_min_ft, coalesce(height_max, -1) AS height_max_ft,
    coalesce(dbh_min, -1) AS diameter_min_in, coalesce(dbh_max, -1) AS diameter_max_in,
    coalesce(nullif(shade_production, ''), 'Unknown') AS shade_production,
    coalesce(nullif(irrigation_requirements, ''), 'Unknown') AS irrigation_requirements,
    coalesce(nullif(tree_form, ''), 'Unknown') AS form, coalesce(nullif(tree_type, ''), 'Unknown') AS type,
    latitude, longitude, coalesce(location_description, '') AS location_description,
    coalesce(nullif(nativity, ''), 'Unknown') AS nativity, coalesce(nullif(iucn_status, ''), 'Unknown') AS iucn_status,
    coalesce(nullif(ipc_rating, ''), 'Unknown') AS ipc_rating, coalesce(ipc_url, '') AS ipc_url,
    coalesce(eol_id, -1) AS eol_id, coalesce(eol_url, '') AS eol_url,
    concat(address, ' ', street) AS address, 'Santa Monica' AS city, 'CA' AS state,
    entries.row_no IS NOT NULL AS heritage, year_added AS heritageYear, heritage_number AS heritageNumber,
    nullif(heritage_text, '') AS heritageText,
    update_id, modified_at, is_deleted
FROM sources AS tree
LEFT JOIN species_by_name AS species ON botanical_name = coalesce(name_botanical, '')
LEFT JOIN entries ON entries.tree_id = tree.tree_id
