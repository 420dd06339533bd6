-- The last row of the sheet for each name, null counting as ''.
SELECT * REPLACE (coalesce(botanical_name, '') AS botanical_name) FROM species_attributes
QUALIFY row_no = max(row_no) OVER (PARTITION BY coalesce(botanical_name, ''))
