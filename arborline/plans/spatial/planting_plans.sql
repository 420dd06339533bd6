-- The first line feature of each layer and segment.
SELECT segment, layer AS plan_layer, try_cast(trunc(plant_year) AS INT) AS planting_year,
    replace_species AS replacement_species
FROM line_features QUALIFY feature_no = min(feature_no) OVER (PARTITION BY layer, segment)
