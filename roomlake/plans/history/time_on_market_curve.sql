-- uses: listing_spells
SELECT *,
       product(1 - closed_count / at_risk) OVER (PARTITION BY district ORDER BY days_listed)
           AS survival
FROM (
    SELECT district, days_listed,
           (sum(count(*)) OVER (PARTITION BY district ORDER BY days_listed DESC))::BIGINT at_risk,
           count(closed_on) AS closed_count, count(*) - count(closed_on) AS censored_count
    FROM listing_spells
    WHERE start_seen
    GROUP BY district, days_listed
)
