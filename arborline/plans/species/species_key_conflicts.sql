-- The pairs of id and name on which the two lookups disagree.
WITH pairs AS (
    SELECT species_id, coalesce(name_botanical, '') AS name_botanical, count(*) AS n_rows,
        bool_or(row_no NOT IN (SELECT row_no FROM missing_species_audit)) AS id_known
    FROM tree_inventory GROUP BY 1, 2
)
SELECT pairs.species_id, name_botanical, named.species_id AS lookup_species_id,
    CASE WHEN NOT id_known AND named.row_no IS NULL THEN 'both_unknown'
         WHEN NOT id_known THEN 'id_unknown'
         WHEN named.row_no IS NULL THEN 'name_unknown'
         WHEN named.species_id IS DISTINCT FROM pairs.species_id THEN 'id_differs' END AS problem,
    n_rows
FROM pairs LEFT JOIN species_by_name AS named ON botanical_name = name_botanical
WHERE problem IS NOT NULL
