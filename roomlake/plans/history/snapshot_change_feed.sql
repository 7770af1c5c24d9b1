-- uses: daily_rows, snapshot_days
WITH rooms AS (
    -- Zero is written without a sign, so that equal values have equal text.
    SELECT room_id, ds, previous_ds, next_ds,
           regexp_replace(to_json(listing), '":-0\.0,', '":0.0,', 'g')::JSON AS fields
    FROM daily_rows listing JOIN snapshot_days USING (ds)
)
SELECT ds, room_id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       if(change_type = 'update', array_to_string([
           name FOR name IN json_keys(later)
           IF name NOT IN ('ds', 'district')
              AND json_extract(earlier, name)::TEXT <> json_extract(later, name)::TEXT
       ], ','), NULL) AS changed_columns
FROM (SELECT room_id, next_ds AS ds, fields AS earlier FROM rooms WHERE next_ds IS NOT NULL)
FULL JOIN (SELECT room_id, ds, fields AS later FROM rooms WHERE previous_ds IS NOT NULL)
    USING (room_id, ds)
WHERE json_merge_patch(earlier, '{"ds": null}')::TEXT
      IS DISTINCT FROM json_merge_patch(later, '{"ds": null}')::TEXT
