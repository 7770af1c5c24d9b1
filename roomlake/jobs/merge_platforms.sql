-- uses: current_adverts
SELECT room_id, platform, service_type, replace(replace(title, ',', '.'), chr(10), '. ') AS title,
       floor, area, deposit, rent, maintenance_fee, replace(address, ',', ' ') AS address,
       latitude, longitude,
       CASE WHEN direction NOT IN ('북', '남', '동', '서', '남동', '남서', '북동', '북서') THEN ''
            ELSE direction END AS direction,
       registration_number, agency_name, agent_name, COLUMNS('_count$|^nearest_'),
       property_link, image_link
FROM (
    SELECT unnest(min(advert))
    FROM current_adverts advert
    GROUP BY address, floor, deposit, rent, maintenance_fee
)
