-- uses: daily_rows
SELECT request_id, room_id, visitor_id, ds, deposit, rent
FROM (SELECT DISTINCT * FROM search_requests WHERE visitor_id IS NOT NULL)
JOIN (
    SELECT *, unnest(list_distinct(string_split(replace(address, ',', ' '), ' '))) AS word,
           [if(market_count >= 1, 'market', NULL), if(store_count >= 1, 'store', NULL),
            if(subway_count >= 1, 'subway', NULL), if(restaurant_count >= 1, 'restaurant', NULL),
            if(cafe_count >= 1, 'cafe', NULL), if(hospital_count >= 1, 'hospital', NULL)] AS nearby
    FROM (SELECT DISTINCT ON (room_id) * FROM daily_rows ORDER BY ds)
    WHERE ds > (SELECT min(ds) FROM b_snapshots)
) ON word = nullif(trim(neighbourhood, ' '), '')
WHERE ds - requested_at::DATE BETWEEN 1 AND 7
  AND deposit <= coalesce(max_deposit, 30000) AND rent <= coalesce(max_rent, 200)
  AND list_has_all(nearby, [name FOR name IN coalesce(facilities, []) IF name IS NOT NULL])
  AND (exclude_rooftop AND contains(floor, '옥탑')) IS NOT TRUE
  AND (exclude_basement AND contains(floor, '반지')) IS NOT TRUE
