-- Each name's winning row, and the fields in which its rows conflict or that the winner loses.
WITH cells AS (
    UNPIVOT (
        SELECT row_no, coalesce(botanical_name, '') AS botanical_name,
            COLUMNS(* EXCLUDE (row_no, botanical_name))::VARCHAR
        FROM species_attributes
    ) ON COLUMNS(* EXCLUDE (row_no, botanical_name)) INTO NAME field VALUE cell
),
fields AS (
    SELECT botanical_name, field, count(DISTINCT cell) AS n_values, max(row_no) AS last_filled
    FROM cells WHERE cell <> '' GROUP BY ALL
),
sizes AS (SELECT coalesce(botanical_name, '') AS botanical_name, count(*) AS n_rows FROM species_attributes GROUP BY 1)
SELECT botanical_name, row_no, species_id, eol_id, n_rows,
    coalesce(list(field ORDER BY field) FILTER (n_values > 1), []) AS conflicting_fields,
    coalesce(list(field ORDER BY field) FILTER (last_filled < row_no), []) AS lost_fields
FROM species_by_name JOIN sizes USING (botanical_name) LEFT JOIN fields USING (botanical_name)
GROUP BY botanical_name, row_no, species_id, eol_id, n_rows
