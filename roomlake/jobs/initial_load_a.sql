-- uses: listed_details_a
SELECT * EXCLUDE (ds, fresh) FROM listed_details_a WHERE ds = DATE '2024-08-20'
