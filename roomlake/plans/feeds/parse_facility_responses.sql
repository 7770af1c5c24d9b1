-- uses: facility_kinds
WITH results AS (
    SELECT DISTINCT ON (ds, room_id, category) ds, room_id, category,
           (answer ->> '$.meta.total_count')::BIGINT AS places,
           try_cast(regexp_extract(
               if(places > 0, answer ->> '$.documents[0].distance', ''),
               '^ *([0-9]{1,9})(\.0)? *$', 1
           ) AS BIGINT) AS distance_m
    FROM (SELECT *, try_cast(body AS JSON) AS answer FROM place_responses)
    JOIN facility_kinds USING (category_code)
    WHERE http_status = 200 AND json_type(answer, '$.meta.total_count') IN ('BIGINT', 'UBIGINT')
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT ds, room_id,
       coalesce(max(places) FILTER (category = 'market'), 0) AS market_count,
       max(distance_m) FILTER (category = 'market') AS nearest_market_distance,
       coalesce(max(places) FILTER (category = 'store'), 0) AS store_count,
       max(distance_m) FILTER (category = 'store') AS nearest_store_distance,
       coalesce(max(places) FILTER (category = 'subway'), 0) AS subway_count,
       max(distance_m) FILTER (category = 'subway') AS nearest_subway_distance,
       coalesce(max(places) FILTER (category = 'restaurant'), 0) AS restaurant_count,
       max(distance_m) FILTER (category = 'restaurant') AS nearest_restaurant_distance,
       coalesce(max(places) FILTER (category = 'cafe'), 0) AS cafe_count,
       max(distance_m) FILTER (category = 'cafe') AS nearest_cafe_distance,
       coalesce(max(places) FILTER (category = 'hospital'), 0) AS hospital_count,
       max(distance_m) FILTER (category = 'hospital') AS nearest_hospital_distance
FROM (SELECT DISTINCT ds, room_id FROM place_responses) LEFT JOIN results USING (ds, room_id)
GROUP BY ds, room_id
