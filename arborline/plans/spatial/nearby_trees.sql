-- Each standing tree's five nearest others within 50 metres.
WITH trees AS (SELECT * FROM standing_trees WHERE <<placed>>),
pairs AS (
    SELECT a.tree_id, b.tree_id AS neighbour_id, <<metres_from_a_to_b>> AS distance_m
    FROM trees AS a JOIN trees AS b ON b.latitude BETWEEN a.latitude - 0.0005 AND a.latitude + 0.0005
    WHERE a.tree_id <> b.tree_id AND distance_m <= 50
)
SELECT tree_id, (row_number() OVER (PARTITION BY tree_id ORDER BY distance_m, neighbour_id))::INT AS rank_no,
    neighbour_id, distance_m
FROM pairs QUALIFY rank_no <= 5
