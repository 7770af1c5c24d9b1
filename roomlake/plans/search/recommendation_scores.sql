-- uses: served_rooms, facility_direction_points
SELECT room_id, monthly_cost, total_points,
       rank() OVER (ORDER BY deposit + 240 * rent::HUGEINT DESC) AS price_rank,
       rank() OVER (ORDER BY total_points) AS facility_rank,
       3 * price_rank + 2 * facility_rank AS score
FROM served_rooms JOIN facility_direction_points USING (room_id)
WHERE monthly_cost IS NOT NULL
