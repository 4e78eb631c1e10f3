-- The rows of the comparisons on instance 1.
WITH periods AS (
    SELECT *, if(requested_at = '2025-03-09 08:00:00', 1, 2) AS side, [1] AS chosen FROM {{hourly_ranges}}
    WHERE span = 4 AND outcome = 'ok' AND requested_at IN ('2025-03-09 08:00:00', '2025-03-10 14:00:00')
)
SELECT * EXCLUDE (labels), format('awrdiff_{}_1_{}_1_{}.html', con_name, labels[1], labels[2]) AS file_name
FROM {{compared_statements}}
