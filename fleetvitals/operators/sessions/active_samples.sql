-- Each sample of a session that is inside a call and not idle, once.
SELECT DISTINCT * FROM session_samples WHERE status = 'ACTIVE' AND wait_class <> 'Idle'
