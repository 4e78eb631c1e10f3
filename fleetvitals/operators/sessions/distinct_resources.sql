-- Each row of the resource views once.
SELECT DISTINCT * FROM session_resources
