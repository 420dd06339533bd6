-- Each tree's versions with their periods of validity.
WITH states AS (
    SELECT tree_id, NULL AS modified_at, false AS is_deleted, name_botanical, height_min, dbh_min FROM current_trees
    UNION ALL
    SELECT DISTINCT tree_id, modified_at, is_deleted,
        if(is_deleted, NULL, name_botanical), if(is_deleted, NULL, height_min), if(is_deleted, NULL, dbh_min)
    FROM tree_updates WHERE modified_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY tree_id, modified_at)
),
changes AS (
    SELECT *, json_array(is_deleted, name_botanical, height_min, dbh_min)::VARCHAR AS tracked FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY tree_id ORDER BY modified_at NULLS FIRST)
)
SELECT tree_id, (row_number() OVER in_turn)::INT AS version_no, modified_at AS valid_from,
    lead(modified_at) OVER in_turn AS valid_to, is_deleted, name_botanical, height_min, dbh_min
FROM changes
WINDOW in_turn AS (PARTITION BY tree_id ORDER BY modified_at NULLS FIRST)
