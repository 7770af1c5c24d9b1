-- uses: merge_platforms
SELECT DISTINCT ON (room_id) *, NULL::SMALLINT AS status
FROM merge_platforms
ORDER BY room_id, platform, service_type, title, floor, area, deposit, rent, maintenance_fee,
         address, latitude, longitude, property_link, registration_number, agency_name, agent_name,
         COLUMNS('_count$|^nearest_'), image_link, direction
