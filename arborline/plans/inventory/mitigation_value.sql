-- Each state that empties a site right after one with a tree, priced by that tree.
WITH states AS (
    SELECT tree_id, NULL AS update_id, NULL AS modified_at, false AS is_deleted, name_botanical, dbh_min, dbh_max
    FROM current_trees
    UNION ALL
    SELECT DISTINCT tree_id, update_id, modified_at, is_deleted, name_botanical, dbh_min, dbh_max
    FROM tree_updates WHERE modified_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY tree_id, modified_at)
),
felled AS (
    SELECT tree_id, lead(update_id) OVER in_turn AS update_id, lead(modified_at) OVER in_turn AS felled_at,
        name_botanical, list_avg([inches FOR inches IN [dbh_min, dbh_max] IF inches >= 0]) AS diameter_in
    FROM states
    WINDOW in_turn AS (PARTITION BY tree_id ORDER BY modified_at NULLS FIRST)
    QUALIFY NOT is_deleted AND NOT <<empty_site>> AND lead(<<empty_site>> AND NOT is_deleted) OVER in_turn
),
rated AS (
    SELECT botanical_name, if(rating_group BETWEEN 1 AND 5, 110 - 20 * rating_group, NULL) AS rating_pct
    FROM species_ratings WHERE botanical_name <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY botanical_name)
)
SELECT felled.*, rating_pct, 100 * pi() * (diameter_in / 2) ** 2 * rating_pct / 100 AS compensation
FROM felled LEFT JOIN rated ON botanical_name = name_botanical
