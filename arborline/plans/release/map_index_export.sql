-- The map fields of each record.
SELECT tree_id, name_botanical, name_common, family_name_botanical, family_name_common, nativity, iucn_status,
    if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude, heritage
FROM release_fast
