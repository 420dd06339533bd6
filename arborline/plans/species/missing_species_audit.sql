-- The records whose species id the sheet lacks.
SELECT * FROM tree_inventory AS tree
WHERE NOT EXISTS (SELECT 1 FROM species_attributes AS known WHERE known.species_id IS NOT DISTINCT FROM tree.species_id)
