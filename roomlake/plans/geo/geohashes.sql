-- uses: merge_platforms
-- The seven-character geohash of every merged position, bit by bit; even bits are longitude's.
SELECT latitude, longitude,
       array_to_string([
           '0123456789bcdefghjkmnpqrstuvwxyz'[1 + list_sum([
               (if(n % 2 = 0, x >> (17 - n // 2), y >> (16 - n // 2)) & 1) << (4 - n % 5)
               FOR n IN range(5 * digit, 5 * digit + 5)
           ])::INT]
           FOR digit IN range(7)
       ], '') AS geohash
FROM (
    SELECT DISTINCT latitude, longitude,
           least(floor((latitude::DOUBLE + 90) * 2 ^ 17 / 180), 2 ^ 17 - 1)::BIGINT AS y,
           least(floor((longitude::DOUBLE + 180) * 2 ^ 18 / 360), 2 ^ 18 - 1)::BIGINT AS x
    FROM merge_platforms
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
