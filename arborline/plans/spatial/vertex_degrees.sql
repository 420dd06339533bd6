-- Every vertex of a line or a zone in degrees, the latitude found by iteration.
WITH vertices AS (
    SELECT unnest(flatten(geom_lines), recursive := true) FROM line_features
    UNION
    SELECT unnest(flatten(geom_rings), recursive := true) FROM sound_zones
),
polar AS (SELECT *, (sqrt((x - apex_x) ** 2 + (apex_y - y) ** 2) / a_f) ** (1 / n) AS t FROM state_plane, vertices)
SELECT x, y, degrees(atan2(x - apex_x, apex_y - y) / n) - 118 AS longitude,
    degrees(list_reduce(range(12)::DOUBLE[],
        lambda phi, step: pi() / 2 - 2 * atan(t * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2)))) AS latitude
FROM polar
