SELECT room_id, first(label.status ORDER BY ds DESC, label.status) AS status,
       min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS label_rows,
       count(DISTINCT label.status) > 1 AS conflicting
FROM closed_status label
GROUP BY room_id
