-- The segments and trees of each cycle that is due from 2019-2020 to 2024-2025.
-- Each cycle goes through its turns in order.
WITH calendar AS (
    SELECT (2019 + k) || '-' || (2020 + k) AS fiscal_year,
        unnest(['1', '2' || 'ab'[k % 2 + 1], '3' || 'abc'[k % 3 + 1], '5' || 'abcde'[(k + 1) % 5 + 1]]) AS cycle_no
    FROM range(6) AS years(k)
),
cycles AS (
    SELECT segment, lower(regexp_replace(cycle_no, '<<outer_space>>', '', 'g')) AS turn FROM pruning_segments
    WHERE segment IS NOT NULL AND turn IN (SELECT cycle_no FROM calendar)
    QUALIFY row_number() OVER (PARTITION BY segment ORDER BY source_layer DESC, feature_no DESC) = 1
),
trees AS (SELECT row_no, segment FROM standing_trees JOIN tree_segment_match USING (row_no))
SELECT fiscal_year, cycle_no, count(DISTINCT segment) AS n_segments, count(row_no) AS n_trees
FROM calendar LEFT JOIN cycles ON turn = cycle_no LEFT JOIN trees USING (segment) GROUP BY ALL
