-- The readable features of each city's selected file.
WITH features AS (
    SELECT *, (feature ->> '$.geometry.type') AS geom_type,
        geom_type = 'Point' AND list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE'], [
            coalesce(json_type(feature, '$.geometry.coordinates[0]'), 'absent'),
            coalesce(json_type(feature, '$.geometry.coordinates[1]'), 'absent')
        ]) AS is_point
    FROM feature_objects JOIN city_source_discovery ON file_path = selected_path
)
SELECT feature_no, folder AS city, geom_type,
    if(is_point, try_cast(feature ->> '$.geometry.coordinates[1]' AS DOUBLE), NULL) AS latitude,
    if(is_point, try_cast(feature ->> '$.geometry.coordinates[0]' AS DOUBLE), NULL) AS longitude,
    properties
FROM features
