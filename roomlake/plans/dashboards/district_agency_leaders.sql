-- uses: build_analytics
SELECT district,
       (row_number() OVER (PARTITION BY district ORDER BY listing_count DESC, registration_number))
           ::INT AS agency_rank,
       registration_number, listing_count, share,
       sum(share * share) OVER (PARTITION BY district) AS concentration
FROM (
    SELECT district, registration_number, count(*) AS listing_count,
           count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
    FROM build_analytics
    WHERE registration_number <> ''
    GROUP BY district, registration_number
)
QUALIFY agency_rank <= 5
