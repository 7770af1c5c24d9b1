-- uses: served_rooms, located_places
WITH searches AS (
    SELECT room_id, district, phi, lam,
           unnest((SELECT list(category) FROM facility_kinds)) AS category
    FROM served_rooms
    WHERE located AND district IS NOT NULL
), nearest_of_kind AS (
    SELECT room_id, district, category, radius,
           floor(2 * 6371000 * asin(sqrt(min(
               sin((place_phi - phi) / 2) ^ 2
               + cos(phi) * cos(place_phi) * sin((place_lam - lam) / 2) ^ 2
           ))))::BIGINT AS distance_m
    FROM searches JOIN located_places USING (category)
    GROUP BY room_id, district, category, radius
)
SELECT district, category, count(*) AS listing_count,
       count(*) FILTER (distance_m <= radius) AS covered_count,
       list_sort(list(distance_m))[(count(*) + 1) // 2] AS median_m,
       list_sort(list(distance_m))[(9 * count(*) + 9) // 10] AS p90_m,
       max(distance_m) AS max_m
FROM nearest_of_kind
GROUP BY district, category
