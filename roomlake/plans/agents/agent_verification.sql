-- uses: publish_serving_listings, typed_agents
SELECT room_id, count(certificate_number) AS registry_rows,
       CASE WHEN registry_rows = 0 THEN '미확인'
            WHEN bool_and(certificate_number = '' OR coalesce(agent_code, 2) NOT IN (2, 3))
            THEN '미인증'
            ELSE '인증' END AS certificate_status
FROM publish_serving_listings
LEFT JOIN (FROM typed_agents WHERE registration_number <> '' AND agent_name <> '')
    USING (registration_number, agent_name)
GROUP BY room_id
