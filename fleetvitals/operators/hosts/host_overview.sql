-- What each host's last answers say about it.
WITH answers AS (
    SELECT *, trim(answer, ' ' || chr(9) || chr(10)) AS whole,
           trim(split_part(answer, ',', 1), ' ' || chr(9) || chr(10)) AS before_comma,
           regexp_extract_all([l FOR l IN lines IF starts_with(l, 'CPU(s):')][1], '[^ \t]+')[2] AS cpus,
           regexp_extract_all([l FOR l IN lines IF starts_with(l, 'Thread(s) per core')][1], '[^ \t]+')[4] AS threads,
           regexp_extract_all([l FOR l IN lines IF starts_with(l, 'Mem:')][1], '[^ \t]+')[2] AS memory
    FROM {{latest_outputs}}
)
SELECT host_name, max(whole) FILTER (command = 'hostname -i') AS ip_address,
       max(whole) FILTER (command = 'uname -o') AS os_name, max(whole) FILTER (command = 'uname -r') AS kernel,
       max(before_comma) FILTER (command = 'uptime') AS uptime_text,
       (max(cpus) FILTER (command = 'lscpu' AND regexp_full_match(cpus, '[0-9]{1,9}')))::INT AS cpu_count,
       (max(threads) FILTER (command = 'lscpu' AND regexp_full_match(threads, '[0-9]{1,9}')))::INT AS threads_per_core,
       max(memory) FILTER (command = 'free -h') AS memory_total
FROM (SELECT DISTINCT host_name FROM host_outputs) LEFT JOIN answers USING (host_name)
GROUP BY host_name
