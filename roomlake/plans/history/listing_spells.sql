-- uses: daily_rows, snapshot_days
SELECT room_id, min(ds) AS first_ds, max(ds) AS last_ds, (max(ds) - min(ds) + 1)::INT days_listed,
       last(next_ds ORDER BY ds) AS closed_on, min(day_no) > 1 AS start_seen,
       coalesce(first(district ORDER BY ds), '기타') AS district
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY room_id ORDER BY ds) AS run
    FROM daily_rows JOIN snapshot_days USING (ds)
)
GROUP BY room_id, run
