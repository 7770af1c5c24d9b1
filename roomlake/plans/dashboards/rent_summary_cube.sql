-- uses: scoring_rows
SELECT coalesce(room.district, 'all') AS district, coalesce(room.floor_level, 'all') AS floor_level,
       count(*) AS listing_count, median(deposit) AS median_deposit, median(rent) AS median_rent,
       sum(rent) FILTER (area > 0) / sum(area) FILTER (area > 0 AND rent IS NOT NULL) AS rent_per_m2
FROM scoring_rows room
GROUP BY CUBE (room.district, room.floor_level)
HAVING count(*) > 0
