-- How often the prefix match and the nearest line agree.
SELECT quick.layer, coalesce(match_precision, 0) AS match_precision, count(*) AS n_rows, count(near.segment) AS n_near,
    count(*) FILTER (quick.segment = near.segment) AS n_agree, n_agree / nullif(n_near, 0) AS agree_share
FROM tree_segment_match AS quick JOIN nearest_segment AS near USING (row_no) GROUP BY 1, 2
