-- uses: served_rooms
-- Every ordered pair of located rooms that are at most 300 m apart.
SELECT one.room_id, other.room_id AS other_room_id,
       floor(2 * 6371000 * asin(sqrt(
           sin((other.phi - one.phi) / 2) ^ 2
           + cos(one.phi) * cos(other.phi) * sin((other.lam - one.lam) / 2) ^ 2
       )))::BIGINT AS distance_m
FROM served_rooms one
JOIN served_rooms other ON other.phi BETWEEN one.phi - 0.00005 AND one.phi + 0.00005
WHERE one.located AND other.located AND one.room_id <> other.room_id AND distance_m <= 300
