-- Of all cells around each zone, those on its outline at the finest level and the largest ones wholly inside.
WITH edges AS (
    SELECT feature_no, zone_id, 1024 * longitude AS x1, 1024 * latitude AS y1,
        1024 * onward.longitude AS x2, 1024 * onward.latitude AS y2
    FROM zone_vertices WHERE onward IS NOT NULL
),
extents AS (
    SELECT feature_no, zone_id, min(x1) AS min_x, max(x1) AS max_x, min(y1) AS min_y, max(y1) AS max_y,
        ceil(log2(greatest(max_x - min_x, max_y - min_y, 1)))::INT AS top,
        3 * ceil(greatest(top - 7, 0) / 3)::INT AS finest
    FROM edges GROUP BY feature_no, zone_id
),
levels AS (SELECT *, unnest(generate_series(finest, top)) AS level FROM extents),
spans AS (
    SELECT *, (2 ** level)::BIGINT AS side, 2 ** top AS root,
        [(floor(edge / root) * root)::BIGINT FOR edge IN [min_x, max_x + root, min_y, max_y + root]] AS box
    FROM levels
),
cells AS (
    SELECT *, unnest(range(box[3], box[4], side)) AS y
    FROM (SELECT *, unnest(range(box[1], box[2], side)) AS x FROM spans)
),
marked AS (
    SELECT feature_no, any_value(cells.zone_id) AS zone_id, top, finest, level, side, x, y,
        count(*) FILTER (
            least(x1, x2) <= x + side AND greatest(x1, x2) >= x AND least(y1, y2) <= y + side AND greatest(y1, y2) >= y
            AND abs((x2 - x1) * (y + side / 2 - y1) - (y2 - y1) * (x + side / 2 - x1))
                <= (abs(x2 - x1) + abs(y2 - y1)) * side / 2
        ) AS n_edges,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND x1 + (y - y1) / (y2 - y1) * (x2 - x1) > x) % 2 = 1 AS is_inside
    FROM cells JOIN edges USING (feature_no) GROUP BY feature_no, top, finest, level, side, x, y
)
SELECT feature_no, zone_id, level::INT AS level, x / 1024 AS west, y / 1024 AS south, side / 1024 AS side_degrees,
    if(n_edges > 0, 'boundary', 'inside') AS state, n_edges::INT AS n_edges
FROM marked AS cell
WHERE if(n_edges > 0, level = finest, is_inside) AND NOT EXISTS (
    SELECT * FROM marked AS parent
    WHERE parent.feature_no = cell.feature_no AND parent.level = cell.level + 1 AND parent.n_edges = 0
        AND parent.x = cell.x & -(2 * cell.side) AND parent.y = cell.y & -(2 * cell.side)
)
