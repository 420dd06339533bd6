-- Each district's timely updates, cut wherever more than an hour passes.
WITH marked AS (
    SELECT *, epoch_us(modified_at) - epoch_us(lag(modified_at) OVER (PARTITION BY district ORDER BY modified_at))
        AS gap
    FROM timely_updates
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY district ORDER BY modified_at) AS visit FROM marked
)
SELECT district, min(modified_at) AS first_edit, max(modified_at) AS last_edit, count(*) AS n_updates,
    count(DISTINCT tree_id) AS n_trees
FROM numbered GROUP BY district, visit
