-- uses: feed_room_ids, parse_details_a
WITH rooms AS (
    FROM (SELECT room_id, count(*) AS copies FROM a_listings GROUP BY ALL)
    FULL JOIN (
        SELECT room_id, TRUE AS listed,
               room_type IN ('원룸', '분리형원룸', '오픈형원룸', '투룸', '복층형원룸') AS fresh
        FROM feed_room_ids LEFT JOIN parse_details_a USING (ds, room_id)
        WHERE ds = DATE '2024-08-20'
    ) USING (room_id)
)
SELECT room_id,
       CASE WHEN listed IS NULL THEN 'gone'
            WHEN copies IS NULL THEN if(fresh, 'added', 'skipped')
            WHEN fresh THEN 'refreshed'
            WHEN EXISTS (FROM rooms WHERE fresh AND copies > 0) THEN 'dropped'
            ELSE 'kept' END AS outcome,
       coalesce(copies, 0) AS stored_rows
FROM rooms
