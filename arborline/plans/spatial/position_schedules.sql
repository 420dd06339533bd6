-- One schedule for each position.
WITH plans AS (SELECT * RENAME (plan_layer AS layer) FROM planting_plans),
years AS (SELECT segment, min(fiscal_year) AS pruning_year FROM pruning_listings GROUP BY segment),
zones AS (SELECT origin, id, min(pruning_zone) AS pruning_zone FROM position_zones GROUP BY origin, id)
SELECT origin, id, tree_id, layer, segment, planting_year, replacement_species, pruning_year, pruning_zone
FROM position_segments
LEFT JOIN plans USING (layer, segment) LEFT JOIN years USING (segment) LEFT JOIN zones USING (origin, id)
