-- uses: listed_details_a, stored_rooms_a, feed_room_ids
WITH fresh_rooms AS (
    SELECT * EXCLUDE (ds, fresh) FROM listed_details_a WHERE ds = DATE '2024-08-20' AND fresh
), refreshed AS (
    FROM (SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_count$|^nearest_')) FROM fresh_rooms)
    JOIN (SELECT room_id, COLUMNS('_count$|^nearest_') FROM stored_rooms_a) USING (room_id)
)
FROM fresh_rooms ANTI JOIN stored_rooms_a USING (room_id)
UNION ALL BY NAME
FROM refreshed
UNION ALL BY NAME
FROM stored_rooms_a
WHERE room_id IN (SELECT room_id FROM feed_room_ids WHERE ds = DATE '2024-08-20')
  AND NOT EXISTS (FROM refreshed)
