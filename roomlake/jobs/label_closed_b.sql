-- uses: backfill_closed_labels_b
FROM backfill_closed_labels_b WHERE ds = DATE '2024-08-19'
