-- uses: served_rooms
SELECT room_id,
       CASE WHEN contains(floor, '옥탑') THEN '옥탑'
            WHEN contains(floor, '반지') THEN '반지하'
            WHEN regexp_matches(floor, '[저중고]') THEN NULL
            WHEN storey >= 15 THEN '고' WHEN storey >= 3 THEN '중' WHEN storey >= 1 THEN '저'
       END AS floor_level,
       area, deposit, rent, maintenance_fee, district, direction,
       len([n FOR n IN counts IF n >= 1])::SMALLINT AS facility_count
FROM (
    SELECT *, [*COLUMNS('_count$')] AS counts,
           try_cast(regexp_extract(
               if(suffix(floor, '층'), replace(floor, '층', ''), floor), '^ *([+-]?[0-9]+)', 1
           ) AS DOUBLE) AS storey
    FROM served_rooms
)
WHERE district IS NOT NULL AND floor_level IS NOT NULL
