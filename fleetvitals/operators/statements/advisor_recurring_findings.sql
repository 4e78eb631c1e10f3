-- Per history, how often each finding of the advisor came up.
WITH reports AS (
    SELECT *, [trim(line, ' ') FOR line IN string_split(replace(report, chr(13), ''), chr(10))] AS lines
    FROM (SELECT DISTINCT * FROM (SELECT db_id, dbid, snap_id, unnest(advisor_tasks, recursive := true)
                                  FROM awr_snapshots))
), mentioned AS (
    SELECT db_id, dbid, snap_id, finding, regexp_extract(heading, '([0-9]+)%', 1)::INT AS pct,
           if(starts_with(third, 'Advice: '), third[9:], NULL) AS advice
    FROM (SELECT db_id, dbid, snap_id, unnest(lines) AS heading, unnest(lines[2:]) AS finding,
                 unnest(lines[3:]) AS third FROM reports)
    WHERE regexp_full_match(heading, 'Finding [0-9]{1,9} \([0-9]{1,9}% of activity\)') AND finding <> ''
)
SELECT db_id, dbid, finding,
       nullif(regexp_extract(finding, '[Ss]tatement ([A-Za-z0-9]{13})($|[^A-Za-z0-9])', 1), '') AS sql_id,
       min(advice) AS advice, count(*) AS mentions, count(DISTINCT snap_id) AS snapshots,
       min(snap_id) AS first_snap, max(snap_id) AS last_snap, avg(pct) AS avg_pct, max(pct) AS max_pct,
       count(DISTINCT db_id) OVER (PARTITION BY finding) AS fleet_databases
FROM mentioned GROUP BY db_id, dbid, finding
