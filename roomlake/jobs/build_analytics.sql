-- uses: merge_platforms, district_names
SELECT *
FROM (
    SELECT room_id, floor, area, deposit, rent, maintenance_fee,
           (SELECT arg_min(name, place) FROM district_names WHERE contains(address, name)) district,
           latitude, longitude, registration_number, agency_name, agent_name, COLUMNS('_count$')
    FROM merge_platforms
)
WHERE district IS NOT NULL
