-- Each database's current control files.
SELECT db_id, db_unique_name, unnest(control_files) AS file_name FROM {{latest_polls}}
