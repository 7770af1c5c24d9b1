-- uses: training_rows
SELECT feature, bucket, count(*) FILTER (status = 0) AS closed_rows,
       count(*) FILTER (status = 1) AS unclosed_rows, closed_rows / count(*) AS close_rate
FROM (
    SELECT status, unnest(['district', 'floor_level', 'facility_count', 'rent', 'all']) AS feature,
           unnest([district, floor_level, facility_count::TEXT,
                   if(rent IS NULL, 'unknown', least(greatest(rent // 10 * 10, 0), 200)::TEXT),
                   'all']) AS bucket
    FROM training_rows
)
GROUP BY feature, bucket
