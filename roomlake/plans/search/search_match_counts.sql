-- uses: neighbourhood_rooms
SELECT request_id, count(*) FILTER (fits) AS match_count,
       min(monthly_cost) FILTER (fits) AS lowest_monthly_cost
FROM (SELECT DISTINCT request_id FROM search_requests)
LEFT JOIN neighbourhood_rooms USING (request_id)
GROUP BY request_id
