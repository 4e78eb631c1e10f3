-- Each container once per way in which it is open.
SELECT DISTINCT db_id, con_id, con_name, open_mode, restricted FROM {{container_status}}
