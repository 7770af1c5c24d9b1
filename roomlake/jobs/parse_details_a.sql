-- uses: item_answers, agent_directory_a
SELECT room.ds, room_id, 'A' AS platform,
       item ->> 'roomType' AS room_type,
       item ->> 'serviceType' AS service_type,
       try_cast(item ->> '$.area.전용면적M2' AS DOUBLE)::FLOAT AS area,
       item ->> '$.floor.floor' AS floor,
       try_cast(regexp_extract(item ->> '$.price.deposit', '^-?[0-9]+$') AS BIGINT) AS deposit,
       try_cast(regexp_extract(item ->> '$.price.rent', '^-?[0-9]+$') AS BIGINT) AS rent,
       try_cast(item ->> '$.manageCost.amount' AS DOUBLE)::FLOAT AS maintenance_fee,
       try_cast(item ->> '$.location.lat' AS DOUBLE)::FLOAT AS latitude,
       try_cast(item ->> '$.location.lng' AS DOUBLE)::FLOAT AS longitude,
       item ->> 'roomDirection' AS direction,
       if(json_exists(item, '$.jibunAddress'),
          item ->> 'jibunAddress', item ->> '$.addressOrigin.localText') AS address,
       'https://a.example/share/'
           || MAP {'원룸': 'oneroom', '빌라': 'villa', '오피스텔': 'officetel'}[service_type]
           || '/' || room_id AS property_link,
       registration_number, agency_name, agent_name,
       item ->> 'title' AS title,
       item ->> 'description' AS description,
       (item ->> 'imageThumbnail') || '?w=400&h=300&q=70&a=1' AS image_link,
       try_strptime(item ->> 'updatedAt', '%Y-%m-%d %H:%M:%S') AS update_at
FROM (
    SELECT DISTINCT ON (ds, room_id) * FROM item_answers ORDER BY fetched_at DESC, response_id DESC
) room
ASOF LEFT JOIN agent_directory_a agent ON room.agent_no = agent.agent_no AND room.ds >= agent.ds
WHERE (item ->> 'status') = 'open'
