-- uses: served_rooms, room_place_distances
SELECT room_id,
       count(*) FILTER (category = 'market') AS market_count,
       min(distance_m) FILTER (category = 'market') AS nearest_market_distance,
       count(*) FILTER (category = 'store') AS store_count,
       min(distance_m) FILTER (category = 'store') AS nearest_store_distance,
       count(*) FILTER (category = 'subway') AS subway_count,
       min(distance_m) FILTER (category = 'subway') AS nearest_subway_distance,
       count(*) FILTER (category = 'restaurant') AS restaurant_count,
       min(distance_m) FILTER (category = 'restaurant') AS nearest_restaurant_distance,
       count(*) FILTER (category = 'cafe') AS cafe_count,
       min(distance_m) FILTER (category = 'cafe') AS nearest_cafe_distance,
       count(*) FILTER (category = 'hospital') AS hospital_count,
       min(distance_m) FILTER (category = 'hospital') AS nearest_hospital_distance
FROM served_rooms LEFT JOIN room_place_distances USING (room_id)
GROUP BY room_id
