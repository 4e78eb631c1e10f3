-- Each database's installed components.
SELECT db_id, comp_id, comp_name, version, status,
       CASE WHEN regexp_full_match(modified, '\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(modified, '%d-%b-%Y %H:%M:%S') END AS modified_at
FROM (SELECT db_id, unnest(components, recursive := true) FROM {{latest_polls}})
