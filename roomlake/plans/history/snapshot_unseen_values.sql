-- uses: snapshot_rows
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *,
           -- Zero is written without a sign, so that equal values have equal text.
           regexp_replace(to_json(listing), '":-0\.0,', '":0.0,', 'g')::JSON AS fields
    FROM snapshot_rows listing
    WHERE ds IN (DATE '2024-08-19', DATE '2024-08-19' - 1)
), cells AS (
    SELECT row_no, ds, name, place, json_extract(fields, name)::TEXT AS value
    FROM (
        SELECT *, unnest(json_keys(fields)) AS name,
               generate_subscripts(json_keys(fields), 1) AS place
        FROM numbered
    )
    WHERE name <> 'ds'
), flags AS (
    SELECT row_no, string_agg(name, ',' ORDER BY place) AS unseen_columns
    FROM (FROM cells WHERE ds = DATE '2024-08-19')
    ANTI JOIN (FROM cells WHERE ds < DATE '2024-08-19') USING (name, value)
    GROUP BY row_no
)
SELECT room_id, floor, area, deposit, rent, maintenance_fee, address, COLUMNS('_count$'),
       unseen_columns
FROM numbered JOIN flags USING (row_no)
