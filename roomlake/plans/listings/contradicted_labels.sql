-- uses: latest_labels, current_adverts
SELECT DISTINCT source, room_id, last_ds AS labelled_on, label_rows
FROM current_adverts JOIN latest_labels USING (room_id)
WHERE status = 0
