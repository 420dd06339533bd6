-- Each city's ten most frequent common names.
WITH counts AS (
    SELECT city, trim(regexp_replace(name_common, '<<space>>+', ' ', 'g')) AS name, count(*) AS n_trees
    FROM harmonise_cities WHERE name NOT IN ('', 'Vacant Site', 'Stump') GROUP BY ALL
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY n_trees DESC, name))::INT AS rank_no, name AS name_common,
    n_trees, n_trees / sum(n_trees) OVER (PARTITION BY city) AS city_share,
    sum(n_trees) OVER (PARTITION BY name) / sum(n_trees) OVER () AS region_share
FROM counts QUALIFY rank_no <= 10
