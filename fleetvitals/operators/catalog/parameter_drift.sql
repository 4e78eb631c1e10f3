-- Each change of a parameter between polls.
WITH settings AS (
    SELECT db_id, inst_id, name, polled_at, max(value) AS value
    FROM (SELECT db_id, polled_at, unnest(init_params, recursive := true) FROM database_polls)
    WHERE inst_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2, 3, 4
), changes AS (
    SELECT db_id, inst_id, name AS param_name, polled_at, lag(polled_at) OVER w AS previous_polled_at,
           lag(value) OVER w AS old_value, value AS new_value
    FROM settings
    WINDOW w AS (PARTITION BY db_id, inst_id, name ORDER BY polled_at)
    QUALIFY previous_polled_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
)
SELECT *, (SELECT count(*) FROM settings
           WHERE db_id = c.db_id AND polled_at = c.polled_at AND name = c.param_name
             AND value IS DISTINCT FROM c.new_value) AS disagreeing_instances
FROM changes c
