-- uses: training_rows, scoring_rows
WITH sides AS (
    SELECT TRUE AS trained, * EXCLUDE (status) FROM training_rows
    UNION ALL
    SELECT FALSE, * FROM scoring_rows
), measures AS (
    SELECT trained, unnest(['area', 'deposit', 'rent', 'maintenance_fee']) AS feature,
           unnest([area::DOUBLE, deposit, rent, maintenance_fee]) AS value
    FROM sides
), deciles AS (
    SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list_sort(list(value)) AS ascending
        FROM measures
        WHERE trained AND value IS NOT NULL
        GROUP BY feature
    )
), buckets AS (
    SELECT trained, feature,
           if(value IS NULL, NULL, coalesce(len([c FOR c IN cuts IF c < value]), 0))::TEXT AS bucket
    FROM measures LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT trained, unnest(['floor_level', 'district', 'direction', 'facility_count']),
           unnest([floor_level, district, direction, facility_count::TEXT])
    FROM sides
), shares AS (
    SELECT feature, t_rows / sum(t_rows) OVER (PARTITION BY feature) AS t,
           s_rows / sum(s_rows) OVER (PARTITION BY feature) AS s
    FROM (
        SELECT feature, count(*) FILTER (trained) + 1 AS t_rows,
               count(*) FILTER (NOT trained) + 1 AS s_rows
        FROM buckets
        GROUP BY feature, bucket
    )
)
SELECT feature, count(s) AS bucket_count, coalesce(sum((s - t) * ln(s / t)), 0) AS psi
FROM unnest(['area', 'deposit', 'rent', 'maintenance_fee',
             'floor_level', 'district', 'direction', 'facility_count']) AS features (feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
