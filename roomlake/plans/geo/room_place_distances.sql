-- uses: served_rooms, located_places
-- The places within their category's radius of each served room.
SELECT room_id, category, place_id, place_name,
       floor(2 * 6371000 * asin(sqrt(
           sin((place_phi - phi) / 2) ^ 2
           + cos(phi) * cos(place_phi) * sin((place_lam - lam) / 2) ^ 2
       )))::BIGINT AS distance_m
FROM served_rooms JOIN located_places ON place_phi BETWEEN phi - 0.0003 AND phi + 0.0003
WHERE located AND distance_m <= radius
