-- Each record's geohash.
SELECT row_no, tree_id, latitude, longitude, <<geohash>> AS geohash, geohash[:5] AS cell FROM tree_inventory
