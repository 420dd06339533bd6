-- The records with at least one fault.
WITH checked AS (
    SELECT row_no, tree_id, list_sort(list_filter([
        if(row_no < max(row_no) OVER same_tree, 'superseded', NULL),
        if(content <> arg_max(content, row_no) OVER same_tree, 'conflicting', NULL),
        if(coalesce(name_botanical, '') = '', 'no_name', NULL),
        CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
                  OR (latitude = 0 AND longitude = 0) THEN 'no_position'
             WHEN abs(latitude) >= 90 OR abs(longitude) >= 180 THEN 'out_of_range' END,
        if(height_min > height_max, 'height_bounds', NULL),
        if(dbh_min > dbh_max, 'dbh_bounds', NULL),
        if(<<modified_on>> IS NULL, 'bad_date', NULL)
    ], lambda fault: fault IS NOT NULL)) AS faults
    FROM (SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE row_no)))::VARCHAR AS content FROM tree_inventory)
    WINDOW same_tree AS (PARTITION BY tree_id)
)
SELECT * FROM checked WHERE len(faults) > 0
