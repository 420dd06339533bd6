-- The updates with an unknown species id, per id.
SELECT species_id, count(DISTINCT update_id) AS n_updates, count(DISTINCT tree_id) AS n_trees,
    min(received_at) AS first_received_at, first(tree_id ORDER BY received_at, update_id) AS first_tree_id,
    first(name_botanical ORDER BY received_at, update_id) AS name_botanical
FROM tree_updates AS edit
WHERE NOT is_deleted
    AND NOT EXISTS (SELECT 1
    FROM species_attributes AS known WHERE known.species_id IS NOT DISTINCT FROM edit.species_id)
GROUP BY species_id
