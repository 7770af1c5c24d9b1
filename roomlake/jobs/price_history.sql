-- uses: snapshot_days
WITH runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY room_id, deposit, rent ORDER BY ds) AS run
    FROM (
        SELECT DISTINCT ON (room_id, ds) room_id, ds, deposit, rent
        FROM b_snapshots
        ORDER BY rent, deposit
    ) JOIN snapshot_days USING (ds)
)
SELECT room_id, (row_number() OVER (PARTITION BY room_id ORDER BY min(ds)))::INT AS version_no,
       min(ds) AS valid_from, last(next_ds ORDER BY ds) AS valid_to, deposit, rent
FROM runs
GROUP BY room_id, deposit, rent, run
