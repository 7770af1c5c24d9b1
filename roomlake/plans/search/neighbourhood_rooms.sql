-- uses: served_rooms
-- Each request with every room of its neighbourhood, and which further tests the room passes.
SELECT request_id, room_id, monthly_cost, deposit, rent, address,
       deposit <= coalesce(max_deposit, 30000) AND rent <= coalesce(max_rent, 200) AS affordable,
       affordable
       AND list_has_all(nearby, [name FOR name IN coalesce(facilities, []) IF name IS NOT NULL])
       AND (exclude_rooftop AND contains(floor, '옥탑')) IS NOT TRUE
       AND (exclude_basement AND contains(floor, '반지')) IS NOT TRUE AS fits
FROM (SELECT DISTINCT * FROM search_requests)
JOIN (
    SELECT *, unnest(list_distinct(string_split(address, ' '))) AS word,
           [if(market_count >= 1, 'market', NULL), if(store_count >= 1, 'store', NULL),
            if(subway_count >= 1, 'subway', NULL), if(restaurant_count >= 1, 'restaurant', NULL),
            if(cafe_count >= 1, 'cafe', NULL), if(hospital_count >= 1, 'hospital', NULL)] AS nearby
    FROM served_rooms
) ON word = nullif(trim(neighbourhood, ' '), '')
