-- uses: price_map_points, geohashes
SELECT geohash[:zoom] AS tile, zoom, count(*) AS listing_count,
       median(deposit) AS median_deposit, median(rent_fee) AS median_rent_fee
FROM (
    SELECT *, unnest([5, 6, 7]) AS zoom
    FROM price_map_points JOIN geohashes USING (latitude, longitude)
    WHERE latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132
)
GROUP BY ALL
