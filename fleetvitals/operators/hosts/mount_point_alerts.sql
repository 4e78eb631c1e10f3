-- Watched file systems that are at least 80 percent full.
SELECT host_name, captured_at, filesystem, mounted_on, use_pct,
       'Mount point :"' || mounted_on || ' is (' || use_pct || '%) utilized" on ' || host_name || ' as on '
           || strftime(captured_at, '%Y-%m-%d %H:%M:%S') AS message
FROM {{file_system_lines}}
WHERE watched AND use_pct >= 80
