-- Each sound zone's vertices, in feet and degrees, together with the next one on the ring.
WITH rings AS (
    SELECT feature_no, zone_id, generate_subscripts(geom_rings, 1) AS ring_no, unnest(geom_rings) AS ring
    FROM sound_zones
),
numbered AS (
    SELECT feature_no, zone_id, ring_no, generate_subscripts(ring, 1) AS vertex_no, unnest(ring, recursive := true)
    FROM rings
)
SELECT *, lead({x: x, y: y, longitude: longitude, latitude: latitude})
    OVER (PARTITION BY feature_no, ring_no ORDER BY vertex_no) AS onward
FROM numbered JOIN vertex_degrees USING (x, y)
