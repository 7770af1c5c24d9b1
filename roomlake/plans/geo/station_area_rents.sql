-- uses: nearest_places
SELECT place_id, station.place_name, count(room_id) AS listing_count,
       avg(distance_m) AS mean_distance_m, median(monthly_cost) AS median_monthly_cost
FROM located_places station
LEFT JOIN (FROM nearest_places WHERE place_rank = 1) USING (place_id)
LEFT JOIN served_rooms USING (room_id)
WHERE station.category = 'subway'
GROUP BY ALL
