-- Each inventory record with the plans of its segment in either layer.
SELECT row_no, tree_id, segment, plan_layer, planting_year, replacement_species
FROM tree_segment_match LEFT JOIN planting_plans USING (segment)
