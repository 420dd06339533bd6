-- The outcome of requesting each planted species' page.
SELECT eol_id, n_rows, http_status,
    CASE WHEN objects IS NULL THEN 'failed' WHEN len(objects) = 0 THEN 'no_images' ELSE 'ok' END AS outcome,
    coalesce(len(objects), 0)::INT AS n_objects
FROM (SELECT eol_id, count(*) AS n_rows FROM release_fast WHERE eol_id > 0 GROUP BY eol_id)
LEFT JOIN media_pages USING (eol_id) LEFT JOIN page_objects USING (eol_id)
