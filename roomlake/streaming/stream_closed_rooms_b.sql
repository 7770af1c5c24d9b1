-- uses: snapshot_days
SELECT room_id, ds AS last_seen, next_but_one_ds AS confirmed_on, min(rent) AS rent
FROM b_snapshots room JOIN snapshot_days USING (ds)
WHERE next_but_one_ds IS NOT NULL
  AND NOT EXISTS (
      FROM b_snapshots later
      WHERE later.room_id = room.room_id AND later.ds IN (next_ds, next_but_one_ds)
  )
GROUP BY ALL
