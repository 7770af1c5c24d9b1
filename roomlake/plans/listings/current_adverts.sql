-- Platform A's stored rows and platform B's newest snapshot, in platform B's column order.
SELECT * REPLACE (if(isnan(area), NULL, area) AS area,
                  if(isnan(maintenance_fee), NULL, maintenance_fee) AS maintenance_fee,
                  if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude)
FROM (
    SELECT * EXCLUDE (ds), 'B' AS source
    FROM b_snapshots
    WHERE ds = (SELECT max(ds) FROM b_snapshots)
    UNION ALL BY NAME
    SELECT * EXCLUDE (room_type, description, update_at, direction), 'A' AS source,
           MAP {'N': '북', 'S': '남', 'E': '동', 'W': '서',
                'SE': '남동', 'SW': '남서', 'NE': '북동', 'NW': '북서'}[direction] AS direction
    FROM a_listings
)
