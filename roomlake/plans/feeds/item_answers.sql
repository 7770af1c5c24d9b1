-- The detail responses that describe a room.
SELECT response_id, ds, fetched_at, answer ->> '$.item.itemId' AS room_id,
       json_extract(answer, '$.item') AS item, answer ->> '$.agent.agentUserNo' AS agent_no
FROM (SELECT *, try_cast(body AS JSON) AS answer FROM a_item_responses)
WHERE http_status = 200 AND json_type(answer, '$.item.itemId') IN ('BIGINT', 'UBIGINT')
