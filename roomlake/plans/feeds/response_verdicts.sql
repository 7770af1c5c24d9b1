-- Every landed response with what was asked and, if it fails, the reason.
WITH responses AS (
    SELECT 'a_cell_responses' AS source, to_json({cell: cell}) AS request, '$.items' AS needed, *
    FROM a_cell_responses
    UNION ALL BY NAME
    SELECT 'a_item_responses' AS source, to_json({room_id: room_id}) AS request,
           '$.item.itemId' AS needed, *
    FROM a_item_responses
    UNION ALL BY NAME
    SELECT 'a_agent_responses' AS source, to_json({agent_no: agent_no}) AS request,
           '$.userNo' AS needed, *
    FROM a_agent_responses
    UNION ALL BY NAME
    SELECT 'b_page_responses' AS source, to_json({crawl_id: crawl_id, page_no: page_no}) AS request,
           '$.result.roomList' AS needed, *
    FROM b_page_responses
    UNION ALL BY NAME
    SELECT 'b_room_responses' AS source, to_json({room_id: room_id, kind: kind}) AS request,
           if(kind = 'near', '$.address', '$.room') AS needed, *
    FROM b_room_responses
    UNION ALL BY NAME
    SELECT 'place_responses' AS source,
           to_json({room_id: room_id, category_code: category_code}) AS request,
           '$.meta.total_count' AS needed, *
    FROM place_responses
)
SELECT DISTINCT source, response_id, ds, request::TEXT AS request, fetched_at,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(try_cast(body AS JSON), needed), 'NULL') = 'NULL'
            THEN 'missing_field' END AS reason
FROM responses
