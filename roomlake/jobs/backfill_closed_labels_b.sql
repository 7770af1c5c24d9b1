-- uses: daily_rows
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address, NULL::TEXT AS direction,
       market_count, store_count, subway_count, restaurant_count, cafe_count, hospital_count,
       0::SMALLINT AS status, room.ds + 1 AS ds
FROM daily_rows room
WHERE room.ds + 1 IN (SELECT ds FROM b_snapshots)
  AND NOT EXISTS (
      FROM b_snapshots later WHERE later.room_id = room.room_id AND later.ds = room.ds + 1
  )
