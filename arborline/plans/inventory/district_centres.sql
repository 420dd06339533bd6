-- The median position of each district's placed current trees.
SELECT district, median(latitude) AS latitude, median(longitude) AS longitude
FROM current_trees WHERE district IS NOT NULL AND <<placed>> GROUP BY district
