-- Each inventory record joined to each year's listings of its segment.
SELECT row_no, tree_id, tree.segment, coalesce(a.fiscal_year, b.fiscal_year, c.fiscal_year) AS pruning_year
FROM tree_segment_match AS tree
LEFT JOIN pruning_listings AS a ON a.segment = tree.segment AND a.fiscal_year = '2017-2018'
LEFT JOIN pruning_listings AS b ON b.segment = tree.segment AND b.fiscal_year = '2018-2019'
LEFT JOIN pruning_listings AS c ON c.segment = tree.segment AND c.fiscal_year = '2019-2020'
