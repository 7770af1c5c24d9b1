-- uses: publish_serving_listings, geohashes
SELECT room_id, spot.geohash[:6] AS geohash,
       regexp_extract(
           spot.geohash,
           '^(wydnp|wydj[hjkmnpqrstuvwxyz]|wydq[0-9dehks]|wydm[0-9bcdefghjkmstuvwy]|wydhz[wxyz])'
       ) AS cell
FROM publish_serving_listings JOIN geohashes spot USING (latitude, longitude)
WHERE cell <> ''
