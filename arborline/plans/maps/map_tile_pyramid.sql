-- The current trees per zoom and tile.
SELECT zoom::INT AS zoom, floor((longitude + 180) / 360 * 2 ** zoom)::INT AS tile_x,
    floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
    count(*) AS n_trees, count(*) FILTER (tree_id IN (SELECT tree_id FROM heritage_trees)) AS n_heritage,
    count(DISTINCT nullif(name_botanical, '')) AS n_names, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM current_trees, range(6, 18) AS zooms(zoom) WHERE <<placed>> AND abs(latitude) < 85 GROUP BY 1, 2, 3
