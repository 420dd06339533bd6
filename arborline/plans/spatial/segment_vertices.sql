-- Each line feature's vertices with their geohashes.
WITH numbered AS (
    SELECT feature_no, layer, segment, generate_subscripts(flatten(geom_lines), 1) AS vertex_no,
        unnest(flatten(geom_lines), recursive := true)
    FROM line_features
)
SELECT feature_no, vertex_no::INT AS vertex_no, layer, segment, longitude, latitude, <<geohash>> AS geohash
FROM numbered JOIN vertex_degrees USING (x, y)
