SELECT ds, entry ->> 'itemId' AS room_id, count(DISTINCT cell) AS cell_count,
       min(cell) AS first_cell, min(fetched_at) AS listed_at
FROM (
    SELECT *, unnest(json_extract(try_cast(body AS JSON), '$.items[*]')) AS entry
    FROM a_cell_responses
    WHERE http_status = 200
)
WHERE json_type(entry, '$.itemId') IN ('BIGINT', 'UBIGINT')
GROUP BY ALL
