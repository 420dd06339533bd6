-- Each position's segment by the longest shared geohash prefix.
WITH candidates AS (
    SELECT layer, segment, min(feature_no) OVER (PARTITION BY layer, segment) AS debut, geohash FROM segment_vertices
),
cells AS (
    SELECT layer, geohash[:length] AS prefix, arg_max(segment, debut) AS segment
    FROM candidates, range(1, 10) AS lengths(length) GROUP BY ALL
),
best AS (
    SELECT origin, id, arg_max(segment, length) AS segment, max(length)::INT AS match_precision
    FROM (SELECT *, geohash[:length] AS prefix FROM positions, range(1, 10) AS lengths(length))
    JOIN cells USING (layer, prefix)
    GROUP BY ALL
)
SELECT origin, id, tree_id, layer, segment, match_precision FROM positions LEFT JOIN best USING (origin, id)
