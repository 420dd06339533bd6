-- Each position with every zone that a ray going east from it crosses an odd number of times.
WITH level AS (
    SELECT origin, id, feature_no, zone_id, (v.latitude > p.latitude) <> (onward.latitude > p.latitude) AS straddles,
        p.longitude BETWEEN least(v.longitude, onward.longitude) AND greatest(v.longitude, onward.longitude) AS beside,
        (onward.longitude - v.longitude) * (p.latitude - v.latitude)
            - (onward.latitude - v.latitude) * (p.longitude - v.longitude) AS side,
        onward.latitude - v.latitude AS rise
    FROM (SELECT * FROM positions WHERE <<located>>) AS p
    JOIN zone_vertices AS v
        ON p.latitude BETWEEN least(v.latitude, onward.latitude) AND greatest(v.latitude, onward.latitude)
    WHERE onward IS NOT NULL
)
SELECT origin, id, feature_no AS zone_feature_no, zone_id AS pruning_zone FROM level GROUP BY ALL
HAVING count(*) FILTER (straddles AND sign(side) = sign(rise)) % 2 = 1 AND NOT bool_or(beside AND side = 0)
