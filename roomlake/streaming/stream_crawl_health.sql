SELECT source, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS call_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       count(*) FILTER (http_status = 429) AS throttled_count
FROM (
    SELECT 'a_item_responses' AS source, response_id, fetched_at, http_status FROM a_item_responses
    UNION
    SELECT 'b_room_responses', response_id, fetched_at, http_status FROM b_room_responses
)
GROUP BY ALL
