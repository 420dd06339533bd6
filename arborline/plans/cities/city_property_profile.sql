-- How each property of each file is filled.
WITH members AS (SELECT file_path, unnest(properties, recursive := true) FROM feature_objects),
counted AS (SELECT *, count(*) OVER (PARTITION BY file_path, name, value) AS uses FROM members)
SELECT file_path, name AS property, count(*) AS n_present, count(nullif(value, '')) AS n_filled,
    count(DISTINCT nullif(value, '')) AS n_distinct,
    count(*) FILTER (regexp_full_match(value, '<<number>>')) AS n_numeric,
    first(value ORDER BY uses DESC, value) FILTER (value <> '') AS top_value
FROM counted GROUP BY file_path, name
