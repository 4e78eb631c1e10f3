-- Every waiter's path, walked one step at a time until it ends or meets itself; a session is [instance, sid].
WITH RECURSIVE links AS (
    SELECT DISTINCT db_id, sample_ts, [inst_id, sid] AS node,
                    [coalesce(blocking_instance, inst_id), blocking_session] AS target
    FROM session_samples WHERE blocking_session IS NOT NULL
), walks AS (
    SELECT db_id, sample_ts, node, [node] AS path, target FROM links
    UNION ALL
    SELECT w.db_id, w.sample_ts, w.node, list_append(w.path, l.node), l.target
    FROM walks w JOIN links l ON l.db_id = w.db_id AND l.sample_ts = w.sample_ts AND l.node = w.target
    WHERE NOT list_contains(w.path, l.node)
)
SELECT *, list_contains(path, target) AS loops FROM walks
QUALIFY row_number() OVER (PARTITION BY db_id, sample_ts, node ORDER BY len(path) DESC) = 1
