SELECT window_minutes, window_start, window_start + to_minutes(window_minutes) AS window_end, region,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM (
    SELECT 5 AS window_minutes, window_start, region, truck_id
    FROM regional_pings
    WHERE _ingested_at < TIMESTAMP '2025-11-03'
    UNION ALL
    SELECT 10, time_bucket(INTERVAL 10 MINUTE, event_ts), region, truck_id FROM regional_pings
)
GROUP BY window_minutes, window_start, region
