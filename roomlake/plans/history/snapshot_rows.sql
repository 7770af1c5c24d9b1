-- The snapshots with NaN as null.
SELECT * REPLACE (if(isnan(area), NULL, area) AS area,
                  if(isnan(maintenance_fee), NULL, maintenance_fee) AS maintenance_fee,
                  if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude)
FROM b_snapshots
