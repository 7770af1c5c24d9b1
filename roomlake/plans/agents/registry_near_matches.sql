-- uses: publish_serving_listings
WITH unmatched AS (
    SELECT registration_number, agent_name, count(*) AS listing_count
    FROM publish_serving_listings ANTI JOIN agent_registry USING (registration_number, agent_name)
    WHERE registration_number IS NOT NULL AND agent_name IS NOT NULL
    GROUP BY ALL
), same_digits AS (
    SELECT typed.*, entry.registration_number AS registry_number, entry.agent_name AS registry_name,
           replace(typed.agent_name, ' ', '') AS a, replace(entry.agent_name, ' ', '') AS b
    FROM unmatched typed
    JOIN agent_registry entry
      ON regexp_replace(typed.registration_number, '[^0-9]', '', 'g')
         = nullif(regexp_replace(entry.registration_number, '[^0-9]', '', 'g'), '')
    WHERE entry.agent_name <> ''
)
SELECT DISTINCT ON (registration_number, agent_name)
       registration_number, agent_name, registry_number, registry_name,
       (a <> b)::INT AS name_edits, listing_count
FROM same_digits
-- Leaving out one place of either name, or the same place of both, makes them equal.
WHERE a = b OR list_bool_or([
    a[:i] || a[i + 2:] IN (b, b[:i] || b[i + 2:]) OR a = b[:i] || b[i + 2:]
    FOR i IN range(greatest(length(a), length(b)))
])
ORDER BY name_edits, registry_number, registry_name
