-- Each folder's files and the one to load.
WITH files AS (
    SELECT *, split_part(file_path, '/', 1) AS folder,
        len(string_split(file_path, '/')) = 2 AND ends_with(file_path, '.geojson') AS usable
    FROM city_features WHERE contains(file_path, '/')
),
folders AS (
    SELECT folder, folder IN (SELECT city FROM city_properties) AS registered, count(DISTINCT file_path) AS n_files,
        count(DISTINCT file_path) FILTER (usable) AS n_geojson, min(file_path) FILTER (usable) AS path,
        count(*) FILTER (usable) AS n
    FROM files GROUP BY folder
)
SELECT folder, registered, n_files, n_geojson, if(registered AND n_geojson = 1, path, NULL) AS selected_path,
    if(selected_path IS NULL, 0, n) AS n_features
FROM folders
