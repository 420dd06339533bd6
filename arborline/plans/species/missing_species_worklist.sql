-- The audit's findings per species id, ranked.
WITH findings AS (
    SELECT *, count(*) OVER (PARTITION BY species_id, name_botanical) AS uses FROM missing_species_audit
)
SELECT species_id, count(*) AS n_rows, count(DISTINCT tree_id) AS n_trees,
    first(name_botanical ORDER BY uses DESC, name_botanical) FILTER (name_botanical <> '') AS name_botanical,
    max(<<modified_on>>) AS last_modified,
    (row_number() OVER (ORDER BY count(DISTINCT tree_id) DESC, species_id NULLS LAST))::INT AS priority
FROM findings GROUP BY species_id
