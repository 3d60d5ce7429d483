SELECT truck_id, count(*) FILTER (is_bad) AS removed, max(event_ts) AS old_event_ts,
       max(event_ts) FILTER (NOT is_bad) AS event_ts,
       arg_max(latitude, event_ts) FILTER (NOT is_bad) AS latitude,
       arg_max(longitude, event_ts) FILTER (NOT is_bad) AS longitude
FROM (
    SELECT *, _ingested_at >= TIMESTAMP '2025-11-04 14:00' AND _ingested_at < TIMESTAMP '2025-11-04 20:00' AS is_bad
    FROM pings
)
GROUP BY truck_id
HAVING removed > 0
