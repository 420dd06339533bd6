-- The differences between the records of the current trees and those after all updates.
WITH old AS (
    SELECT tree_id, to_json(struct_pack(*COLUMNS(* EXCLUDE row_no))) AS before
    FROM release_fast WHERE row_no IN (SELECT row_no FROM current_trees)
),
new AS (SELECT tree_id, to_json(struct_pack(*COLUMNS(* EXCLUDE update_id))) AS after FROM release_nightly_merge),
findings AS (
    SELECT tree_id, unnest(CASE WHEN before IS NULL THEN ['(tree added)'] WHEN after IS NULL THEN ['(tree removed)']
        ELSE [name FOR name IN json_keys(before) IF json_extract(before, name) <> json_extract(after, name)] END)
            AS field
    FROM old FULL JOIN new USING (tree_id)
)
SELECT field, count(*) AS n_trees, min(tree_id) AS example_tree_id FROM findings GROUP BY field
