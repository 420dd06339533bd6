-- Each inventory record's nearest line within 300 feet.
WITH edges AS (
    SELECT feature_no, layer, segment, unnest(line[:-2]) AS a, unnest(line[2:]) AS b
    FROM (SELECT *, unnest(geom_lines) AS line FROM line_features)
),
gaps AS (
    SELECT id, feature_no, segment, b.x - a.x AS dx, b.y - a.y AS dy,
        if(dx = 0 AND dy = 0, 0, greatest(0, least(1, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy))))
            AS along,
        sqrt((a.x + along * dx - x) ** 2 + (a.y + along * dy - y) ** 2) AS gap
    FROM tree_feet JOIN edges USING (layer)
    WHERE x BETWEEN least(a.x, b.x) - 301 AND greatest(a.x, b.x) + 301
),
tied AS (
    SELECT id, feature_no, segment, min(gap) AS distance_ft FROM gaps WHERE gap <= 300 GROUP BY id, feature_no, segment
    QUALIFY min(gap) <= min(min(gap)) OVER (PARTITION BY id) + 0.000001
)
SELECT id AS row_no, tree_id, layer, feature_no, segment, distance_ft
FROM positions LEFT JOIN tied USING (id) WHERE origin = 'inventory'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feature_no) = 1
