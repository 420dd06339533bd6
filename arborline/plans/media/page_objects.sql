-- Each recorded page that is usable, with its list of objects.
WITH pages AS (SELECT eol_id, try_cast(response_body AS JSON) AS page FROM media_pages WHERE http_status = 200)
SELECT eol_id, json_extract(page, '$.taxonConcept.dataObjects[*]') AS objects
FROM pages WHERE json_type(page, '$.taxonConcept') = 'OBJECT'
