-- uses: current_adverts
SELECT source, room_id, kept_room_id, count(*) AS removed_rows
FROM (
    SELECT *, min(room_id) OVER (PARTITION BY address, floor, deposit, rent, maintenance_fee)
                  AS kept_room_id
    FROM current_adverts
)
WHERE room_id <> kept_room_id
GROUP BY ALL
