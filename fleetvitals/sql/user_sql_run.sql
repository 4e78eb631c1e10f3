-- The statements whose text contains each of the example fragments, with their plans, worst time and activity.
SELECT search_no, db_id, sql_id, coalesce(plans, 0) AS plan_count, worst_elapsed_s,
       coalesce(samples, 0) AS active_samples
FROM (SELECT DISTINCT search_no, db_id, sql_id
      FROM sql_cursors, (VALUES (1, ''), (2, $$o''clock$$), (3, $$%' OR 'a'='a$$)) AS searches(search_no, fragment)
      WHERE contains(sql_fulltext, fragment))
LEFT JOIN (SELECT db_id, sql_id, count(DISTINCT plan_hash_value) AS plans FROM {{plan_lookup}} GROUP BY ALL)
    USING (db_id, sql_id)
LEFT JOIN (SELECT db_id, sql_id, max(avg_elapsed_s) AS worst_elapsed_s FROM {{sql_exec_history}}
           WHERE begin_interval_time >= TIMESTAMP '2025-03-10' GROUP BY ALL) USING (db_id, sql_id)
LEFT JOIN (SELECT db_id, sql_id, count(*) AS samples FROM {{active_sessions}}
           WHERE sample_ts >= TIMESTAMP '2025-03-10' GROUP BY ALL) USING (db_id, sql_id)
