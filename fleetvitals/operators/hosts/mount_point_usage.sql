-- Every file system of every listing.
SELECT * EXCLUDE (watched) FROM {{file_system_lines}}
