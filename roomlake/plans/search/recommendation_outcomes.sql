-- uses: recommendation_scores, feed_room_ids, parse_rooms_b
WITH listed AS (
    SELECT 'A' AS platform, room_id FROM feed_room_ids QUALIFY ds = max(ds) OVER ()
    UNION
    SELECT 'B', room_id FROM parse_rooms_b QUALIFY ds = max(ds) OVER ()
), measured AS (
    SELECT platform, listed.room_id IS NULL AS gone,
           unnest(['score', 'price_rank', 'facility_rank']) AS measure,
           unnest([score, price_rank, facility_rank]) AS value
    FROM recommendation_scores JOIN served_rooms USING (room_id)
    LEFT JOIN listed USING (platform, room_id)
    WHERE platform IN (SELECT platform FROM listed)
), pairs AS (
    SELECT platform, measure, avg((1 + sign(went.value - stayed.value)) / 2) AS auc
    FROM measured went JOIN measured stayed USING (platform, measure)
    WHERE went.gone AND NOT stayed.gone
    GROUP BY ALL
)
SELECT platform, measure, decile, count(*) AS room_count, count(*) FILTER (gone) AS gone_count, auc
FROM (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY platform, measure ORDER BY value) - 1)
                  // count(*) OVER (PARTITION BY platform, measure))::INT AS decile
    FROM measured
) LEFT JOIN pairs USING (platform, measure)
GROUP BY ALL
