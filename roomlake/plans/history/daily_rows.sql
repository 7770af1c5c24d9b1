-- uses: snapshot_rows, district_names
-- Each room's row of each day, with its district.
SELECT *, (SELECT arg_min(name, place) FROM district_names WHERE contains(address, name)) district
FROM (SELECT unnest(min(listing)) FROM snapshot_rows listing GROUP BY room_id, ds)
