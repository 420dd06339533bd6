-- Each zone's Shannon index and leading species.
WITH shares AS (
    SELECT pruning_zone, name_botanical, count(DISTINCT row_no) AS n,
        count(DISTINCT row_no) / sum(count(DISTINCT row_no)) OVER (PARTITION BY pruning_zone) AS share
    FROM standing_trees JOIN tree_zone_join USING (row_no)
    WHERE name_botanical <> '' AND pruning_zone IS NOT NULL
    GROUP BY pruning_zone, name_botanical
)
SELECT pruning_zone, sum(n)::BIGINT AS n_trees, count(*) AS n_species, 0 - sum(share * ln(share)) AS shannon,
    first(name_botanical ORDER BY n DESC, name_botanical) AS top_species, max(share) AS top_share
FROM shares GROUP BY pruning_zone
