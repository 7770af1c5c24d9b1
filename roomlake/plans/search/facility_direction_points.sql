-- uses: publish_serving_listings
SELECT room_id,
       if(market_count >= 1, 3, 0) AS market_points,
       len([m FOR m IN [100, 300, 500] IF nearest_store_distance <= m])::INT AS store_points,
       if(subway_count >= 1, 3, 0) AS subway_points,
       len([n FOR n IN [0, 5, 15] IF restaurant_count > n])::INT AS restaurant_points,
       len([m FOR m IN [100, 300, 500] IF nearest_cafe_distance <= m])::INT AS cafe_points,
       len([n FOR n IN [0, 7, 20] IF hospital_count > n])::INT AS hospital_points,
       CASE WHEN contains(direction, '남') THEN 3
            WHEN regexp_matches(direction, '[서북]') THEN -3
            ELSE 0 END AS direction_points,
       market_points + store_points + subway_points + restaurant_points + cafe_points
           + hospital_points + direction_points AS total_points
FROM publish_serving_listings
