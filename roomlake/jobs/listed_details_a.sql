-- uses: parse_details_a, feed_room_ids, landed_facilities
-- Each day's listed open rooms as rows of the listing table, with newly measured facilities.
SELECT room.* EXCLUDE (title, description, image_link, update_at), nearby.* EXCLUDE (spot),
       title, description, image_link, update_at,
       room_type IN ('원룸', '분리형원룸', '오픈형원룸', '투룸', '복층형원룸') AS fresh
FROM parse_details_a room
SEMI JOIN feed_room_ids USING (ds, room_id)
JOIN landed_facilities nearby ON spot = {latitude: latitude, longitude: longitude}
