-- Each polled tablespace once.
SELECT DISTINCT * FROM tablespace_polls
