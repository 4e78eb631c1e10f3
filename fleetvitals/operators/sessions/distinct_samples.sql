-- Each session sample once.
SELECT DISTINCT * FROM session_samples
