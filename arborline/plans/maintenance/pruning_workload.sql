-- The standing trees per pruning year and zone.
SELECT pruning_year, pruning_zone, count(*) AS n_trees, count(DISTINCT segment) AS n_segments,
    count(*) FILTER (tree_id IN (SELECT tree_id FROM heritage_trees)) AS n_heritage,
    coalesce(sum(dbh_min), 0)::BIGINT AS trunk_inches, count(*) - count(dbh_min) AS n_unmeasured
FROM standing_trees JOIN tree_schedule_single USING (tree_id) GROUP BY pruning_year, pruning_zone
