-- The cities' features in common columns.
WITH raw AS (
    SELECT *, map_from_entries(properties) AS p,
        regexp_replace(p['DBH'], '<<outer_space>>', '', 'g') AS diameter,
        regexp_replace(p[height_key], '<<outer_space>>', '', 'g') AS height
    FROM geojson_feature_scan JOIN city_properties USING (city)
),
decoded AS (
    SELECT *,
        [
            array_to_string([
                if(regexp_matches(run, '\pL'), upper(run[1]) || lower(run[2:]), run)
                FOR run IN regexp_extract_all(words, '\pL+|\PL+')
            ], '')
            FOR words IN [p[common_key], p[botanical_key], p[street_key], string_split(p['ADDR'], 'ARCADIA')[1]]
        ] AS titled,
        if(list_contains(diameters, diameter), regexp_extract_all(diameter, '\d+'), [])::INT[] AS inches,
        if(list_contains(heights, height), regexp_extract_all(height, '\d+'), [])::INT[] AS feet
    FROM raw
)
SELECT feature_no, city, p[id_key] AS tree_id, titled[1] AS name_common, titled[2] AS name_botanical,
    if(city = 'arcadia', titled[4], p[number_key] || ' ' || titled[3]) AS address, latitude, longitude,
    if(city = 'bellflower' AND regexp_full_match(p['EstValue'], '<<number>>'), try_cast(p['EstValue'] AS DOUBLE), NULL)
        AS estimated_value,
    CASE WHEN diameters IS NOT NULL THEN coalesce(inches[1], -1)
         WHEN city = 'los-angeles-county' AND regexp_full_match(p['DIAMETER'], '<<number>>')
         THEN try_cast(p['DIAMETER'] AS DOUBLE) END AS diameter_min_in,
    if(diameters IS NULL, NULL, coalesce(inches[2], -1))::DOUBLE AS diameter_max_in,
    if(heights IS NULL, NULL, coalesce(feet[1], -1)) AS height_min_ft,
    if(heights IS NULL, NULL, coalesce(feet[2], -1)) AS height_max_ft
FROM decoded
