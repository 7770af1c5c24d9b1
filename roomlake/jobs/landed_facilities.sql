-- uses: parse_details_a, parse_rooms_b, located_places
-- The facility columns at every position that a landed response names.
WITH spots AS (
    SELECT {latitude: latitude, longitude: longitude} AS spot,
           latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132 AS located,
           radians(latitude::DOUBLE) AS phi, radians(longitude::DOUBLE) AS lam
    FROM (
        SELECT latitude, longitude FROM parse_details_a
        UNION
        SELECT latitude, longitude FROM parse_rooms_b
    )
), in_reach AS (
    SELECT spot, category,
           floor(2 * 6371000 * asin(sqrt(
               sin((place_phi - phi) / 2) ^ 2
               + cos(phi) * cos(place_phi) * sin((place_lam - lam) / 2) ^ 2
           )))::BIGINT AS distance_m
    FROM spots JOIN located_places ON place_phi BETWEEN phi - 0.0003 AND phi + 0.0003
    WHERE located AND distance_m <= radius
)
SELECT spot,
       count(*) FILTER (category = 'market') AS market_count,
       min(distance_m) FILTER (category = 'market') AS nearest_market_distance,
       count(*) FILTER (category = 'store') AS store_count,
       min(distance_m) FILTER (category = 'store') AS nearest_store_distance,
       count(*) FILTER (category = 'subway') AS subway_count,
       min(distance_m) FILTER (category = 'subway') AS nearest_subway_distance,
       count(*) FILTER (category = 'restaurant') AS restaurant_count,
       min(distance_m) FILTER (category = 'restaurant') AS nearest_restaurant_distance,
       count(*) FILTER (category = 'cafe') AS cafe_count,
       min(distance_m) FILTER (category = 'cafe') AS nearest_cafe_distance,
       count(*) FILTER (category = 'hospital') AS hospital_count,
       min(distance_m) FILTER (category = 'hospital') AS nearest_hospital_distance
FROM spots LEFT JOIN in_reach USING (spot)
GROUP BY spot
