-- uses: feed_room_ids, item_answers
SELECT ds, room_id, listed_at,
       min(fetched_at) FILTER (fetched_at BETWEEN listed_at AND listed_at + INTERVAL 4 HOUR)
           AS detail_at,
       detail_at IS NULL AS overdue
FROM feed_room_ids LEFT JOIN item_answers USING (ds, room_id)
GROUP BY ds, room_id, listed_at
