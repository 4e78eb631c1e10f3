-- Every line of a listing that shows a file system, parsed, and whether alerts watch it.
WITH split AS (
    SELECT *, regexp_extract_all(line, '[^ \t]+') AS f
    FROM (SELECT host_name, captured_at, unnest(string_split(replace(output_text, chr(13), ''), chr(10))) AS line
          FROM (SELECT DISTINCT * FROM host_outputs WHERE command = 'df -h'))
), sized AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '[0-9]+(\.[0-9]+)?[KMGTP]?')
                    THEN try_cast(rtrim(x, 'KMGTP') AS DOUBLE) * pow(1024, instr('KMGTP', x[-1])) END
               FOR x IN f[2:4]] AS sizes
    FROM split WHERE len(f) >= 6 AND regexp_full_match(f[5], '[0-9]{1,3}%')
)
SELECT host_name, captured_at, f[1] AS filesystem, sizes[1] AS size_bytes, sizes[2] AS used_bytes,
       sizes[3] AS avail_bytes, try_cast(rtrim(f[5], '%') AS INT) AS use_pct,
       rtrim(regexp_replace(line, '^[ \t]*([^ \t]+[ \t]+){5}', ''), ' ' || chr(9)) AS mounted_on,
       NOT regexp_matches(line, '^Filesystem|tmpfs|cdrom') AS watched
FROM sized
