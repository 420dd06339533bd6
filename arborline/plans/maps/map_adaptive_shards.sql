-- The shortest geohash prefixes that at most 500 current trees have.
WITH prefixes AS (
    SELECT tree_id, geohash, geohash[:length] AS prefix, count(*) OVER (PARTITION BY geohash[:length]) AS n
    FROM tree_geohash_index, range(1, 10) AS lengths(length) WHERE row_no IN (SELECT row_no FROM current_trees)
),
trees AS (
    SELECT tree_id, coalesce(min(prefix) FILTER (n <= 500), min(geohash), 'unlocated') AS shard
    FROM prefixes GROUP BY 1
)
SELECT shard, count(*) AS n_trees, min(tree_id) AS min_tree_id, max(tree_id) AS max_tree_id FROM trees GROUP BY shard
