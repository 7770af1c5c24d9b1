-- uses: close_rooms
WITH rooms AS (
    SELECT room_id, area::DOUBLE AS area, monthly_cost
    FROM served_rooms
    WHERE located AND area > 0 AND monthly_cost IS NOT NULL
), chosen AS (
    SELECT pair.room_id, other_room_id, other.monthly_cost AS other_cost,
           row_number() OVER (PARTITION BY pair.room_id ORDER BY distance_m, other_room_id) AS place
    FROM close_rooms pair
    JOIN rooms one ON one.room_id = pair.room_id
    JOIN rooms other ON other.room_id = other_room_id
    WHERE abs(one.area - other.area) <= 5
    QUALIFY place <= 5
)
SELECT room_id, monthly_cost, count(place)::INT AS comparable_count,
       arg_min(other_room_id, place) AS nearest_room_id, median(other_cost) AS comparable_cost
FROM rooms LEFT JOIN chosen USING (room_id)
GROUP BY room_id, monthly_cost
