-- Each stretch of polls with the same state.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY db_id ORDER BY polled_at)
              - row_number() OVER (PARTITION BY db_id, database_role, open_mode, log_mode, flashback_on
                                   ORDER BY polled_at) AS stretch
    FROM (SELECT DISTINCT db_id, polled_at, database_role, open_mode, log_mode, flashback_on FROM database_polls)
), stretches AS (
    SELECT * EXCLUDE (polled_at), min(polled_at) AS valid_from, count(*) AS polls FROM placed GROUP BY ALL
)
SELECT db_id, valid_from, lead(valid_from) OVER w AS valid_to, (row_number() OVER w)::INT AS version,
       database_role, open_mode, log_mode, flashback_on, polls
FROM stretches
WINDOW w AS (PARTITION BY db_id ORDER BY valid_from)
