-- Each register entry with its tree and its status.
SELECT entry.row_no, entry.tree_id, heritage_number, tree.row_no AS inventory_row_no, name_botanical,
    CASE WHEN entry.tree_id IS NULL THEN 'no_id'
         WHEN entry.row_no < max(entry.row_no) OVER (PARTITION BY entry.tree_id) THEN 'superseded'
         WHEN tree.row_no IS NULL THEN 'not_in_inventory'
         WHEN <<empty_site>> THEN 'tree_gone'
         ELSE 'ok' END AS status
FROM heritage_trees AS entry LEFT JOIN current_trees AS tree ON tree.tree_id = entry.tree_id
