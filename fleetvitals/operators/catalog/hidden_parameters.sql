-- Underscore parameters with their values and flags.
SELECT db_id, ksppinm AS param_name, ksppstdf AS is_default, s.ksppstvl AS session_value, i.ksppstvl AS instance_value,
       if(ksppiflg & 256 <> 0, 'TRUE', 'FALSE') AS session_modifiable,
       ['FALSE', 'IMMEDIATE', 'DEFERRED', 'IMMEDIATE'][((coalesce(ksppiflg, 0) >> 16) & 3) + 1] AS system_modifiable
FROM (SELECT db_id, unnest(param_defs, recursive := true) FROM {{latest_polls}})
JOIN (SELECT db_id, unnest(param_session, recursive := true) FROM {{latest_polls}}) s USING (db_id, indx)
JOIN (SELECT db_id, unnest(param_system, recursive := true) FROM {{latest_polls}}) i USING (db_id, indx)
WHERE starts_with(ksppinm, '_')
