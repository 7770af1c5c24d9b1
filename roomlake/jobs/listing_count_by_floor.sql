-- uses: build_analytics
SELECT CASE WHEN contains(listing.floor, '반지층') THEN '반지하'
            WHEN regexp_full_match(listing.floor, '[0-9]+') THEN listing.floor || '층'
            WHEN listing.floor = '옥탑' THEN '옥탑방'
            ELSE listing.floor END AS floor,
       count(*)::INT AS property_count
FROM build_analytics listing
WHERE NOT regexp_matches(listing.floor, '[고중저]')
GROUP BY ALL
