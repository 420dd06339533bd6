-- The features of any file that are a JSON object, with their properties as a list.
WITH parsed AS (SELECT feature_no, file_path, try_cast(feature_json AS JSON) AS feature FROM city_features)
SELECT *, if(json_type(feature, '$.properties') = 'OBJECT', list_sort([
        {name: member.key, value: member.value ->> '$'}
        FOR member IN map_entries(try_cast(feature -> 'properties' AS MAP(VARCHAR, JSON)))
    ]), []) AS properties
FROM parsed WHERE json_type(feature) = 'OBJECT'
