-- The first three objects of each page that have an image URL.
SELECT eol_id, image_no::INT AS image_no, (objects[image_no] ->> '$.eolMediaURL') AS source_url,
    eol_id || '_' || image_no || '.' || string_split(source_url, '.')[-1] AS file_name,
    'https://cdn.example/img/' || file_name AS url,
    if(json_type(objects[image_no], '$.rightsHolder') = 'VARCHAR',
        regexp_replace(objects[image_no] ->> '$.rightsHolder', '<<outer_space>>', '', 'g'), '') AS author_name,
    'https://species.example/pages/' || eol_id || '/media' AS author_url
FROM page_objects, range(1, 4) AS numbers(image_no)
WHERE json_type(objects[image_no], '$.eolMediaURL') = 'VARCHAR'
