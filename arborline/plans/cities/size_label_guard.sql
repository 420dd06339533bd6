-- Each city's size labels against those declared for it.
WITH sizes AS (
    SELECT city, 'DBH' AS property, diameters AS declared FROM city_properties WHERE diameters IS NOT NULL
    UNION ALL
    SELECT city, height_key, heights FROM city_properties WHERE heights IS NOT NULL
),
labels AS (
    SELECT city, property, declared, map_from_entries(properties)[property] AS label,
        regexp_replace(label, '<<outer_space>>', '', 'g') AS bare,
        NOT regexp_full_match(bare, '-+') AS counts, counts AND NOT list_contains(declared, bare) AS strange
    FROM geojson_feature_scan JOIN sizes USING (city)
)
SELECT city, property, count(DISTINCT label) FILTER (counts) AS n_found, len(declared) AS n_declared,
    n_found <= n_declared AS passed, coalesce(list_sort(list(DISTINCT label) FILTER (strange)), []) AS undeclared,
    count(*) FILTER (strange) AS n_undeclared_rows
FROM labels GROUP BY city, property, declared
