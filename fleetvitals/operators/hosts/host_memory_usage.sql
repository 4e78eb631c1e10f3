-- Memory and swap of every listing of every host.
WITH listings AS (
    SELECT DISTINCT host_name, captured_at, string_split(replace(output_text, chr(13), ''), chr(10)) AS lines
    FROM host_outputs WHERE command = 'free -h' AND output_text IS NOT NULL
), sizes AS (
    SELECT host_name, captured_at,
           [[try_cast(regexp_extract(field, '^([0-9]+(\.[0-9]+)?)(B|[KMGTP]i?)?$', 1) AS DOUBLE)
             * 1024 ** coalesce(list_position(['K', 'M', 'G', 'T', 'P'], regexp_extract(field, '[KMGTP]')), 0)
             FOR field IN regexp_extract_all([line FOR line IN lines IF starts_with(line, kind)][1], '[^ \t]+')]
            FOR kind IN ['Mem:', 'Swap:']] AS bytes
    FROM listings
)
SELECT host_name, captured_at,
       bytes[1][2] AS mem_total_bytes, bytes[1][3] AS mem_used_bytes, bytes[1][4] AS mem_free_bytes,
       100 * mem_used_bytes / nullif(mem_total_bytes, 0) AS mem_used_pct,
       bytes[2][2] AS swap_total_bytes, bytes[2][3] AS swap_used_bytes, bytes[2][4] AS swap_free_bytes,
       100 * swap_used_bytes / nullif(swap_total_bytes, 0) AS swap_used_pct,
       captured_at = max(captured_at) OVER (PARTITION BY host_name) AS is_latest
FROM sizes
