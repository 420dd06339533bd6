-- The planned sites per year and replacement species.
WITH counts AS (
    SELECT planting_year, replacement_species, count(*) FILTER (<<empty_site>>) AS n_empty_sites,
        count(*) FILTER (NOT <<empty_site>> AND name_botanical = replacement_species) AS n_conforming,
        count(*) - n_empty_sites - n_conforming AS n_other
    FROM current_trees JOIN tree_schedule_single USING (tree_id)
    WHERE planting_year IS NOT NULL AND replacement_species <> '' GROUP BY 1, 2
)
SELECT counts.*,
    (sum(n_empty_sites) OVER (PARTITION BY replacement_species ORDER BY planting_year))::BIGINT
        AS cumulative_empty_sites,
    coalesce(nullif(nativity, ''), 'Unknown') AS nativity
FROM counts LEFT JOIN species_by_name ON botanical_name = replacement_species
