-- uses: daily_rows
SELECT day.district, day.ds, count(*) FILTER (room.ds = day.ds) AS room_count,
       median(cost) FILTER (room.ds = day.ds) AS median_cost,
       median(cost) FILTER (room.ds > day.ds - 7) AS median_cost_7d,
       median(cost) FILTER (room.ds = day.ds - 7) AS median_cost_week_before
FROM (SELECT DISTINCT district, ds FROM daily_rows) day
JOIN (SELECT district, ds, deposit / 240 + rent AS cost FROM daily_rows) room
  ON room.district = day.district AND room.ds BETWEEN day.ds - 7 AND day.ds
GROUP BY day.district, day.ds
