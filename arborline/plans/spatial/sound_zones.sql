-- The zones whose rings are all closed and finite.
SELECT * FROM pruning_zones
WHERE list_bool_and([
    coalesce(len(ring) >= 4 AND ring[1] = ring[-1], false)
        AND list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN ring])
    FOR ring IN geom_rings
])
