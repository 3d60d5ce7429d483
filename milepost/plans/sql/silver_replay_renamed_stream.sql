SELECT stream_name,
       (SELECT count(*) FROM checked_backlog) AS rows_read,
       (SELECT count(reason) FROM checked_backlog) AS quarantined,
       inserted,
       (SELECT count(*) FROM clean_backlog) - inserted AS duplicates,
       (SELECT count(*) FROM pings) + (SELECT count(*) FROM new_pings) AS silver_rows,
       turn * (SELECT count(reason) FROM checked_backlog) AS quarantine_rows
FROM (
    SELECT 'silver' AS stream_name, 1 AS turn, count(*) AS inserted FROM new_pings
    UNION ALL
    SELECT 'silver_replay', 2, 0
)
