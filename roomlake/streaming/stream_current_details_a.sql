-- uses: item_answers
SELECT DISTINCT ON (room_id) room_id, response_id, fetched_at, item ->> 'status' AS item_status,
       try_cast(regexp_extract(item ->> '$.price.deposit', '^-?[0-9]+$') AS BIGINT) AS deposit,
       try_cast(regexp_extract(item ->> '$.price.rent', '^-?[0-9]+$') AS BIGINT) AS rent
FROM item_answers
ORDER BY fetched_at DESC, response_id DESC
