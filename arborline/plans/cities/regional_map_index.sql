-- The placed records of all sources with their species fields.
WITH records AS (
    SELECT 'inventory' AS source, row_no AS source_no, name_botanical, name_common, latitude, longitude
    FROM current_trees
    UNION ALL
    SELECT city, feature_no, name_botanical, name_common, latitude, longitude FROM harmonise_cities
),
species AS (
    SELECT *, lower(regexp_replace(botanical_name, '<<outer_space>>', '', 'g')) AS name FROM species_attributes
    WHERE name <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY name)
)
SELECT source, source_no, name_botanical, name_common,
    coalesce(nullif(family_botanical_name, ''), 'Unknown') AS family_name_botanical,
    coalesce(nullif(family_common_name, ''), 'Unknown') AS family_name_common,
    coalesce(nullif(nativity, ''), 'Unknown') AS nativity, coalesce(nullif(iucn_status, ''), 'Unknown') AS iucn_status,
    latitude, longitude
FROM records LEFT JOIN species ON name = lower(regexp_replace(name_botanical, '<<outer_space>>', '', 'g'))
WHERE <<placed>>
