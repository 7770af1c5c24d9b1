SELECT DISTINCT ON (agent_no, ds)
       answer ->> 'userNo' AS agent_no, ds, answer ->> 'agentRegid' AS registration_number,
       answer ->> 'agentName' AS agency_name, answer ->> 'userName' AS agent_name
FROM (SELECT * EXCLUDE (agent_no), try_cast(body AS JSON) AS answer FROM a_agent_responses)
WHERE http_status = 200 AND json_type(answer, '$.userNo') IN ('BIGINT', 'UBIGINT')
ORDER BY fetched_at DESC, response_id DESC
