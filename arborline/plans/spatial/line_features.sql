-- The usable lines of the street and median layers.
SELECT * FROM planting_segments
WHERE layer IN ('street', 'median') AND segment IS NOT NULL AND geom_type IN ('LineString', 'MultiLineString')
    AND list_bool_and([
        coalesce(len(line) >= 2, false)
            AND list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN line])
        FOR line IN geom_lines
    ])
