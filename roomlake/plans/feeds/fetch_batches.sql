-- uses: feed_room_ids
SELECT room_id, row_number() OVER (ORDER BY first_cell, room_id) AS fetch_no,
       ((fetch_no - 1) // 15000)::INT AS batch_no, ds + batch_no AS fetch_date
FROM feed_room_ids
WHERE ds = DATE '2024-08-20'
