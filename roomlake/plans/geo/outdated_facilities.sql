-- uses: served_rooms, room_place_distances
SELECT room_id, category, stored_count, count(place_id) AS current_count,
       min(distance_m) AS current_distance
FROM (
    SELECT room_id,
           unnest(['market', 'store', 'subway', 'restaurant', 'cafe', 'hospital']) AS category,
           unnest([market_count, store_count, subway_count,
                   restaurant_count, cafe_count, hospital_count]) AS stored_count
    FROM served_rooms
    WHERE located
)
LEFT JOIN room_place_distances USING (room_id, category)
GROUP BY room_id, category, stored_count
HAVING (coalesce(stored_count, 0) > 0) <> (current_count > 0)
