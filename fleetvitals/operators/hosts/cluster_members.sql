-- The nodes of each cluster configuration paired with its instances.
WITH found AS (
    SELECT *, [l FOR l IN lines IF regexp_matches(l, '^Database instances?: ')][1] AS instance_line,
           [l FOR l IN lines IF starts_with(l, 'Configured nodes: ')][1] AS node_line
    FROM {{latest_outputs}} WHERE starts_with(command, 'srvctl config database -db ')
), lists AS (
    SELECT *, string_split(substr(instance_line, instr(instance_line, ':') + 2), ',') AS instances,
           string_split(substr(node_line, instr(node_line, ':') + 2), ',') AS nodes
    FROM found WHERE instance_line IS NOT NULL
)
SELECT host_name, substr(command, length('srvctl config database -db ') + 1) AS db_unique_name,
       place::INT AS node_position, trim(nodes[place], ' ') AS node_name,
       trim(instances[place], ' ') AS instance_name, node_name = split_part(host_name, '.', 1) AS is_local
FROM (SELECT *, generate_subscripts(nodes, 1) AS place FROM lists)
