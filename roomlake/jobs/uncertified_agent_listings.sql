-- uses: build_analytics, typed_agents
SELECT agency_name, agent_name, count(*)::INT AS property_count
FROM build_analytics JOIN typed_agents USING (registration_number, agent_name)
WHERE certificate_number = '' OR agent_code NOT IN (2, 3)
GROUP BY ALL
