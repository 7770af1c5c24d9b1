-- uses: district_names
-- The training rows, each with the date of its label.
FROM (
    SELECT room_id,
           CASE WHEN contains(floor, '옥탑') THEN '옥탑'
                WHEN contains(floor, '반지') THEN '반지하'
                WHEN storey >= 15 THEN '고' WHEN storey >= 3 THEN '중' WHEN storey >= 1 THEN '저'
           END AS floor_level,
           if(isnan(area), NULL, area) AS area, deposit, rent,
           if(isnan(maintenance_fee), NULL, maintenance_fee) AS maintenance_fee,
           (SELECT arg_min(name, place) FROM district_names WHERE contains(address, name)) district,
           direction, len([n FOR n IN counts IF n >= 1])::SMALLINT AS facility_count, status, ds
    FROM (
        SELECT *, [*COLUMNS('_count$')] AS counts,
               try_cast(regexp_extract(
                   if(suffix(floor, '층'), replace(floor, '층', ''), floor),
                   '^ *([+-]?[0-9]{1,9}) *$', 1
               ) AS INT) AS storey
        FROM closed_status
    )
)
WHERE status IN (0, 1) AND district IS NOT NULL AND floor_level IS NOT NULL
