-- The registry's cells as agent rows.
SELECT coalesce(registration_number, '') AS registration_number,
       coalesce(agent_name, '') AS agent_name,
       try_cast(regexp_extract(agent_code, '^ *([0-9]{1,9})(\.0)? *$', 1) AS INT) AS agent_code,
       try_cast(regexp_extract(position_code, '^ *([0-9]{1,9})(\.0)? *$', 1) AS INT) position_code,
       coalesce(certificate_number, '') AS certificate_number
FROM agent_registry
