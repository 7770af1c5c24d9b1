-- uses: parse_rooms_b, landed_facilities
WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS answer FROM b_room_responses WHERE http_status = 200
), addresses AS (
    SELECT DISTINCT ON (ds, room_id) ds, room_id, answer ->> 'address' AS address
    FROM answers
    WHERE kind = 'near' AND address IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC
), details AS (
    SELECT DISTINCT ON (ds, room_id) ds, room_id, answer
    FROM answers
    WHERE kind = 'detail' AND json_type(answer, '$.room') = 'OBJECT'
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT room_id, 'B' AS platform, service_type, title, floor, area, deposit, rent, maintenance_fee,
       address, latitude, longitude, property_link,
       answer ->> '$.agent.reg_id' AS registration_number,
       answer ->> '$.agent.name' AS agency_name,
       answer ->> '$.agent.facename' AS agent_name,
       COLUMNS('subway_'), COLUMNS('store_'), COLUMNS('cafe_'),
       COLUMNS('market_'), COLUMNS('restaurant_'), COLUMNS('hospital_'),
       image_link, answer ->> '$.room.direction_str' AS direction, ds
FROM parse_rooms_b
LEFT JOIN addresses USING (ds, room_id)
LEFT JOIN details USING (ds, room_id)
JOIN landed_facilities ON spot = {latitude: latitude, longitude: longitude}
WHERE ds = DATE '2024-08-20'
