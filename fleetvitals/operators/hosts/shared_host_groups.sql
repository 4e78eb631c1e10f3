-- Everything that each database reaches through shared hosts.
WITH RECURSIVE placed AS (
    SELECT DISTINCT db_id, upper(split_part(host_name, '.', 1)) AS host FROM {{database_overview}}
), reach (origin, db_id) AS (
    SELECT DISTINCT db_id, db_id FROM database_polls
    UNION
    SELECT origin, b.db_id FROM reach JOIN placed a USING (db_id) JOIN placed b ON a.host = b.host
)
SELECT origin AS db_id, min(reach.db_id) AS group_id, count(DISTINCT reach.db_id) AS group_databases,
       count(DISTINCT host) AS group_hosts
FROM reach LEFT JOIN placed USING (db_id)
GROUP BY origin
