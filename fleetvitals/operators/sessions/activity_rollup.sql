-- Active samples at each depth of day, database, container and wait class.
SELECT depth::INT AS depth,
       CASE WHEN depth >= 1 THEN s.sample_ts::DATE END AS sample_date,
       CASE WHEN depth >= 2 THEN s.db_id END AS db_id,
       CASE WHEN depth >= 3 THEN s.con_name END AS con_name,
       CASE WHEN depth >= 4 THEN s.wait_class END AS wait_class,
       count(*) AS samples, count(blocking_session) AS blocked_samples, count(DISTINCT sql_id) AS statements
FROM (SELECT *, unnest(range(5)) AS depth FROM {{active_samples}}) s
GROUP BY 1, 2, 3, 4, 5
