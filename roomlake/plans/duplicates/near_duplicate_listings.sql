-- uses: close_rooms
SELECT pair.*, one.platform <> other.platform AS cross_platform
FROM close_rooms pair
JOIN served_rooms one ON one.room_id = pair.room_id
JOIN served_rooms other ON other.room_id = other_room_id
WHERE one.room_id < other.room_id AND distance_m <= 100
  AND one.deposit = other.deposit AND one.rent = other.rent
  AND one.floor_label = other.floor_label AND abs(one.area::DOUBLE - other.area) <= 1
