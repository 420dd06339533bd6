-- Each record once per combination of plan, pruning listings and zone.
SELECT record.*, plan.segment, planting_year, replacement_species, pruning_year, pruning_zone
FROM release_fast AS record
JOIN tree_planting_plan AS plan USING (row_no) JOIN tree_pruning_year USING (row_no) JOIN tree_zone_join USING (row_no)
