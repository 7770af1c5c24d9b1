SELECT ds, row_number() OVER days AS day_no, lag(ds) OVER days AS previous_ds,
       lead(ds) OVER days AS next_ds, lead(ds, 2) OVER days AS next_but_one_ds
FROM (SELECT DISTINCT ds FROM b_snapshots)
WINDOW days AS (ORDER BY ds)
