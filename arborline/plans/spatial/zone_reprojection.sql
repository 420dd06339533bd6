-- The sound zones in degrees, with their bounds, area and perimeter.
WITH rings AS (
    SELECT feature_no, zone_id, ring_no, list({x: longitude, y: latitude} ORDER BY vertex_no) AS ring,
        min(longitude) AS west, min(latitude) AS south, max(longitude) AS east, max(latitude) AS north,
        fsum((onward.x - x) * (onward.y + y) / 2) AS area,
        sum(sqrt((onward.x - x) ** 2 + (onward.y - y) ** 2)) AS length
    FROM zone_vertices GROUP BY ALL
)
SELECT feature_no, zone_id, list(ring ORDER BY ring_no) AS rings, min(west) AS min_longitude,
    min(south) AS min_latitude,
    max(east) AS max_longitude, max(north) AS max_latitude, abs(sum(area)) AS area_sq_ft, sum(length) AS perimeter_ft
FROM rings GROUP BY feature_no, zone_id
