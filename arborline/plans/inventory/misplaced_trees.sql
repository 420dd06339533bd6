-- The trees more than 2 km from their district's centre.
SELECT tree_id, district, b.latitude AS centre_latitude, b.longitude AS centre_longitude,
    <<metres_from_a_to_b>> AS distance_m
FROM (SELECT * FROM current_trees WHERE <<placed>>) AS a JOIN district_centres AS b USING (district)
WHERE distance_m > 2000
