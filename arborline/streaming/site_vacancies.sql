-- Each run of empty updates of a tree, and the planting that ends it.
WITH edits AS (
    SELECT DISTINCT *, <<empty_site>> AS is_empty
    FROM tree_updates WHERE NOT is_deleted AND modified_at IS NOT NULL
),
starts AS (
    SELECT * FROM edits
    QUALIFY is_empty AND NOT lag(is_empty, 1, false) OVER (PARTITION BY tree_id ORDER BY modified_at, update_id)
)
SELECT starts.tree_id, starts.update_id, starts.modified_at AS emptied_at, later.modified_at AS replanted_at,
    later.name_botanical AS new_species,
    ((epoch_us(later.modified_at) - epoch_us(starts.modified_at)) // 86400000000)::INT AS days_empty
FROM starts LEFT JOIN edits AS later ON later.tree_id = starts.tree_id AND NOT later.is_empty
    AND (later.modified_at, later.update_id) > (starts.modified_at, starts.update_id)
QUALIFY row_number() OVER (PARTITION BY starts.update_id ORDER BY later.modified_at, later.update_id) = 1
