-- uses: daily_rows
SELECT DISTINCT ON (later.room_id)
       later.room_id, earlier.room_id AS previous_room_id, later.ds AS relisted_on,
       (later.ds - earlier.ds)::INT AS gap_days, later.rent - earlier.rent AS rent_change
FROM (SELECT DISTINCT ON (room_id) * FROM daily_rows ORDER BY ds) later
JOIN (SELECT DISTINCT ON (room_id) * FROM daily_rows ORDER BY ds DESC) earlier
    USING (address, floor, area)
WHERE address <> '' AND later.ds - earlier.ds BETWEEN 1 AND 7
ORDER BY earlier.ds DESC, earlier.room_id
