-- uses: room_place_distances
SELECT room_id, category,
       (row_number() OVER (PARTITION BY room_id, category ORDER BY distance_m, place_id))::INT
           AS place_rank,
       place_id, place_name, distance_m
FROM room_place_distances
QUALIFY place_rank <= 3
