-- uses: district_names
WITH checked AS (
    SELECT source,
           greatest(strlen(title), strlen(description)) > 4095
           OR greatest(strlen(address), strlen(property_link), strlen(image_link)) > 255
           OR greatest(strlen(room_id), strlen(registration_number),
                       strlen(agency_name), strlen(agent_name)) > 100
           OR greatest(strlen(platform), strlen(room_type), strlen(service_type),
                       strlen(floor), strlen(direction)) > 50 AS too_long,
           count(*) OVER (PARTITION BY source, room_id, ds) > 1 AS repeated_key,
           (deposit >= 0 AND rent >= 0 AND maintenance_fee >= 0 AND NOT isnan(maintenance_fee))
               IS NOT TRUE AS bad_price,
           (area > 0 AND NOT isnan(area)) IS NOT TRUE AS bad_area,
           (latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132)
               IS NOT TRUE AS bad_position,
           NOT EXISTS (FROM district_names WHERE contains(address, name)) AS no_district
    FROM (
        SELECT 'a_listings' AS source, * FROM a_listings
        UNION ALL BY NAME
        SELECT 'b_snapshots' AS source, * FROM b_snapshots
    )
)
SELECT source,
       unnest(['too_long', 'repeated_key', 'bad_price', 'bad_area', 'bad_position', 'no_district'])
           AS rule,
       unnest([count(*) FILTER (too_long), count(*) FILTER (repeated_key),
               count(*) FILTER (bad_price), count(*) FILTER (bad_area),
               count(*) FILTER (bad_position), count(*) FILTER (no_district)]) AS failed_rows,
       count(repeated_key) AS total_rows
FROM (VALUES ('a_listings'), ('b_snapshots')) AS sources (source) LEFT JOIN checked USING (source)
GROUP BY source
