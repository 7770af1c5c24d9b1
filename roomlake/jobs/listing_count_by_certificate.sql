-- uses: build_analytics, typed_agents
SELECT if(certificate_number = '' OR agent_code NOT IN (2, 3), '미인증', '인증') AS certificate_status,
       count(*)::INT AS property_count
FROM build_analytics LEFT JOIN typed_agents USING (registration_number, agent_name)
GROUP BY ALL
