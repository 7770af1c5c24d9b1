-- uses: neighbourhood_rooms
SELECT word AS neighbourhood, count(*) AS request_count,
       count(DISTINCT visitor_id) AS visitor_count, max(rooms) AS listing_count,
       count(*) FILTER (rooms = 0) AS no_supply,
       count(*) FILTER (rooms > 0 AND within_budget = 0) AS over_budget,
       count(*) FILTER (within_budget > 0 AND matching = 0) AS other_wishes
FROM (
    SELECT request_id, visitor_id, trim(neighbourhood, ' ') AS word, count(room_id) AS rooms,
           count(*) FILTER (affordable) AS within_budget, count(*) FILTER (fits) AS matching
    FROM (SELECT DISTINCT * FROM search_requests) LEFT JOIN neighbourhood_rooms USING (request_id)
    GROUP BY ALL
)
WHERE word <> ''
GROUP BY word
