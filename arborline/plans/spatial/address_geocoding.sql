-- The segments whose house-number ranges hold each unplaced tree's address.
WITH trees AS (
    SELECT tree_id, regexp_extract(address, '^[0-9]+') AS digits,
        if(len(digits) <= 9, try_cast(digits AS INT), NULL) AS house_number,
        nullif(lower(trim(regexp_replace(street, '<<space>>+', ' ', 'g'))), '') AS name
    FROM current_trees WHERE NOT <<placed>>
)
SELECT tree_id, house_number, count(DISTINCT segment) AS n_segments, if(n_segments = 1, min(segment), NULL) AS segment
FROM trees LEFT JOIN line_features
    ON layer = 'street' AND name = lower(trim(regexp_replace(full_name, '<<space>>+', ' ', 'g')))
    AND (house_number BETWEEN left_from AND left_to OR house_number BETWEEN left_to AND left_from
        OR house_number BETWEEN right_from AND right_to OR house_number BETWEEN right_to AND right_from)
GROUP BY tree_id, house_number
