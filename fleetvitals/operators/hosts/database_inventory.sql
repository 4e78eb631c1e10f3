-- The entries of each host's latest database registry.
SELECT host_name, line_no::INT AS line_no, captured_at, string_split(line, ':')[1] AS entry_name,
       nullif(string_split(line, ':')[2], '') AS home_path
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM {{latest_outputs}} WHERE command = 'cat /etc/oratab')
WHERE regexp_matches(line, '^[A-Za-z+]')
