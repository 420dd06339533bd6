-- All segments ranked by their share of empty sites.
WITH sites AS (SELECT layer, segment, row_no, name_botanical FROM current_trees JOIN tree_segment_match USING (row_no)),
counts AS (
    SELECT layer, segment, count(row_no) AS n_sites, count(*) FILTER (<<empty_site>>) AS n_empty,
        n_empty / nullif(n_sites, 0) AS vacancy_ratio
    FROM (SELECT DISTINCT layer, segment FROM line_features) LEFT JOIN sites USING (layer, segment) GROUP BY 1, 2
)
SELECT *, row_number() OVER ranking AS priority, (sum(n_empty) OVER ranking)::BIGINT AS cumulative_empty FROM counts
WINDOW ranking AS (ORDER BY vacancy_ratio DESC NULLS LAST, n_empty DESC, layer, segment)
