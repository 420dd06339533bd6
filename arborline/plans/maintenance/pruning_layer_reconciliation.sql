-- Each segment id's features and listings.
SELECT segment, count(*) FILTER (kind = 'street') AS n_street, count(*) FILTER (kind = 'median') AS n_median,
    count(*) FILTER (kind = '2017-2018') AS n_1718, count(*) FILTER (kind = '2018-2019') AS n_1819,
    count(*) FILTER (kind = '2019-2020') AS n_1920,
    CASE WHEN n_street + n_median = 0 THEN 'no_geometry' WHEN n_1718 + n_1819 + n_1920 = 0 THEN 'unscheduled'
         ELSE 'scheduled' END AS status,
    (least(n_street, 1) + least(n_median, 1)) * greatest(n_1718, 1) * greatest(n_1819, 1) * greatest(n_1920, 1)
        AS row_factor
FROM (SELECT segment, layer AS kind FROM line_features UNION ALL SELECT segment, fiscal_year FROM pruning_listings)
GROUP BY segment
