-- The last answer of each host to each command, as text and as lines.
SELECT host_name, command, captured_at, replace(output_text, chr(13), '') AS answer,
       string_split(answer, chr(10)) AS lines
FROM host_outputs WHERE output_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host_name, command ORDER BY captured_at DESC) = 1
