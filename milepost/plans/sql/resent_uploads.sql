SELECT source_file, landed_at, lines,
       first_value(source_file) OVER (PARTITION BY content ORDER BY landed_at, source_file) AS original_file
FROM (
    SELECT source_file, min(landed_at) AT TIME ZONE 'UTC' AS landed_at, count(*) AS lines,
           string_agg(line_no || ':' || raw_line, chr(10) ORDER BY line_no) AS content
    FROM landing_lines
    GROUP BY source_file
)
QUALIFY source_file != original_file
