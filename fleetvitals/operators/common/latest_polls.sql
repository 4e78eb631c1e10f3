-- Each database's latest catalog poll, once.
SELECT * FROM database_polls
QUALIFY row_number() OVER (PARTITION BY db_id ORDER BY polled_at DESC) = 1
