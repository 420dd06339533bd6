-- The parts of the map index before the last day's updates and after them, compared entry by entry.
WITH received AS (
    SELECT DISTINCT update_id, floor(epoch(received_at) / 86400) AS day, day = max(day) OVER () AS on_last_day
    FROM tree_updates
),
entries AS (
    SELECT night, tree_id, json_array(
        tree_id, name_botanical, name_common, family_name_botanical, family_name_common, nativity, iucn_status,
        if(isfinite(latitude), latitude + 0, NULL), if(isfinite(longitude), longitude + 0, NULL), heritage
    )::VARCHAR AS entry
    FROM tree_records LEFT JOIN received USING (update_id), (VALUES (1), (2)) AS nights (night)
    WHERE row_no IS NOT NULL OR modified_at IS NOT NULL AND (night = 2 OR NOT on_last_day)
    QUALIFY row_number() OVER (
        PARTITION BY night, tree_id ORDER BY modified_at DESC NULLS LAST, update_id DESC, row_no DESC
    ) = 1 AND is_deleted IS NOT TRUE
),
numbered AS (
    SELECT *, count(*) FILTER (sha256(tree_id::VARCHAR) LIKE '00%') OVER (
        PARTITION BY night ORDER BY tree_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS part_no
    FROM entries
),
parts AS (
    SELECT night, min(tree_id) AS first_tree_id, max(tree_id) AS last_tree_id, count(*) AS n_trees,
        list(entry ORDER BY tree_id) AS content
    FROM numbered GROUP BY night, part_no
)
SELECT first_tree_id, last_tree_id, n_trees, ['kept', 'new', 'unchanged'][sum(night)::INT] AS action
FROM parts GROUP BY first_tree_id, last_tree_id, n_trees, content
