-- uses: publish_serving_listings, district_names
-- The served listings with the values that many rules derive from them.
SELECT *,
       (SELECT arg_min(name, place) FROM district_names WHERE contains(address, name)) AS district,
       deposit / 240 + rent AS monthly_cost,
       latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132 AS located,
       radians(latitude::DOUBLE) AS phi,
       radians(longitude::DOUBLE) AS lam,
       CASE WHEN contains(floor, '반지층') THEN '반지하'
            WHEN regexp_full_match(floor, '[0-9]+') THEN floor || '층'
            WHEN floor = '옥탑' THEN '옥탑방'
            ELSE floor END AS floor_label
FROM publish_serving_listings
