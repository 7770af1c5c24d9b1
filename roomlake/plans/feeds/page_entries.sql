-- uses: page_lists
-- Every entry that a crawl reaches, and whether it is usable.
WITH entries AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
    FROM page_lists
    WHERE page_no BETWEEN 1 AND stop_page - 1
), pieces AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(entry ->> 'priceTitle', '/')] AS price,
           [trim(piece, ' ') FOR piece IN string_split(entry ->> 'roomDesc', ',')] AS facts
    FROM entries
)
SELECT ds, crawl_id, page_no, entry_no,
       entry ->> 'id' AS room_id,
       entry ->> 'roomTypeName' AS service_type,
       entry ->> 'roomTitle' AS title,
       facts[1] AS floor,
       try_cast(replace(facts[2], 'm²', '') AS DOUBLE)::FLOAT AS area,
       coalesce(list_sum([
           amount[:-2]::BIGINT * if(amount[-1] = '억', 10000, 1)
           FOR amount IN regexp_extract_all(price[1] || '만', '[0-9]+[억만]')
       ]), 0)::BIGINT AS deposit,
       try_cast(regexp_extract(price[2], '^[+-]?[0-9]+$') AS BIGINT) AS rent,
       ('0' || regexp_extract(facts[3], '[0-9]+'))::FLOAT AS maintenance_fee,
       try_cast(entry ->> '$.randomLocation.lat' AS DOUBLE)::FLOAT AS latitude,
       try_cast(entry ->> '$.randomLocation.lng' AS DOUBLE)::FLOAT AS longitude,
       'https://b.example/room/' || room_id AS property_link,
       entry ->> '$.imgUrlList[0]' AS image_link,
       room_id IS NOT NULL AND latitude + longitude + rent + area + maintenance_fee IS NOT NULL
           AS usable
FROM pieces
