-- uses: daily_rows, snapshot_days
WITH rooms AS (
    SELECT room_id, ds, coalesce(district, '기타') AS district, previous_ds, next_ds
    FROM daily_rows JOIN snapshot_days USING (ds)
), events AS (
    SELECT ds, district, 'active' AS event FROM rooms
    UNION ALL
    SELECT ds, district, 'new'
    FROM rooms ANTI JOIN (SELECT room_id, ds AS previous_ds FROM rooms) USING (room_id, previous_ds)
    UNION ALL
    SELECT next_ds, district, 'gone'
    FROM rooms ANTI JOIN (SELECT room_id, ds AS next_ds FROM rooms) USING (room_id, next_ds)
    UNION ALL
    SELECT ds, unnest((SELECT list(DISTINCT district) FROM rooms)), NULL FROM snapshot_days
)
SELECT ds, district, count(*) FILTER (event = 'active') AS active_rooms,
       if(day_no > 1, count(*) FILTER (event = 'new'), NULL) AS new_rooms,
       if(day_no > 1, count(*) FILTER (event = 'gone'), NULL) AS gone_rooms
FROM events JOIN snapshot_days USING (ds)
GROUP BY ds, district, day_no
