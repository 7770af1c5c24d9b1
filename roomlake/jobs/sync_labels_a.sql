-- uses: stored_rooms_a, feed_room_ids
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address,
       if(listed, direction, NULL) AS direction, COLUMNS('_count$'),
       listed::SMALLINT AS status, DATE '2024-08-20' AS ds
FROM (
    SELECT *, room_id IN (SELECT room_id FROM feed_room_ids WHERE ds = DATE '2024-08-20') AS listed
    FROM stored_rooms_a
)
WHERE NOT listed
   OR (update_at < DATE '2024-08-20' - 31 AND room_id NOT IN (SELECT room_id FROM closed_status))
