-- uses: current_adverts, district_names
SELECT coalesce(named, '기타') AS district,
       count(*) FILTER (sources = 'AA') AS only_a, count(*) FILTER (sources = 'BB') AS only_b,
       count(*) FILTER (sources = 'AB') AS on_both, sum(adverts)::BIGINT AS input_rows
FROM (
    SELECT (SELECT arg_min(name, place) FROM district_names WHERE contains(address, name)) AS named,
           min(source) || max(source) AS sources, count(*) AS adverts
    FROM current_adverts
    GROUP BY address, floor, deposit, rent, maintenance_fee
)
GROUP BY ALL
