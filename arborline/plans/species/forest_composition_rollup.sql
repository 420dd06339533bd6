-- Standing trees by family, genus and species.
WITH trees AS (
    SELECT family_name_botanical AS family, nativity,
        coalesce(nullif(split_part(name_botanical, ' ', 1), ''), 'Unknown') AS genus,
        coalesce(nullif(name_botanical, ''), 'Unknown') AS species
    FROM release_fast WHERE row_no IN (SELECT row_no FROM standing_trees)
)
SELECT CASE WHEN family IS NULL THEN 'total' WHEN genus IS NULL THEN 'family' WHEN species IS NULL THEN 'genus'
            ELSE 'species' END AS level,
    family, genus, species, count(*) AS n_trees, count(*) FILTER (lower(nativity) = 'native') AS n_native,
    count(*) / (SELECT count(*) FROM trees) AS share
FROM trees GROUP BY ROLLUP (family, genus, species) HAVING count(*) > 0
