-- Each city feature's nearest current tree within 3 metres.
SELECT feature_no, city, b.tree_id, <<metres_from_a_to_b>> AS distance_m,
    coalesce(nullif(lower(regexp_replace(a.name_common, '<<outer_space>>', '', 'g')), '')
        = lower(regexp_replace(b.name_common, '<<outer_space>>', '', 'g')), false) AS same_name
FROM (SELECT * FROM harmonise_cities WHERE <<placed>>) AS a
JOIN (SELECT * FROM current_trees WHERE <<placed>>) AS b
    ON b.latitude BETWEEN a.latitude - 0.0001 AND a.latitude + 0.0001
WHERE distance_m <= 3
QUALIFY row_number() OVER (PARTITION BY feature_no ORDER BY distance_m, b.tree_id) = 1
