-- The trees that are within 2 km of their district's centre only once a slip is undone.
WITH readings AS (
    SELECT tree_id, district, latitude AS old_latitude, longitude AS old_longitude, unnest([
        {slip: 'none', latitude: latitude, longitude: longitude},
        {slip: 'swapped', latitude: longitude, longitude: latitude},
        {slip: 'longitude sign', latitude: latitude, longitude: -longitude},
        {slip: 'latitude sign', latitude: -latitude, longitude: longitude},
        {slip: 'swapped, longitude sign', latitude: longitude, longitude: -latitude}
    ], recursive := true)
    FROM current_trees
)
SELECT tree_id, district, old_latitude AS latitude, old_longitude AS longitude, slip,
    a.latitude AS new_latitude, a.longitude AS new_longitude, <<metres_from_a_to_b>> AS distance_m
FROM (SELECT * FROM readings WHERE <<located>>) AS a JOIN district_centres AS b USING (district)
WHERE distance_m <= 2000
QUALIFY slip <> 'none' AND row_number() OVER (PARTITION BY tree_id ORDER BY slip <> 'none', distance_m, slip) = 1
