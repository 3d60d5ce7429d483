SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, coalesce(region, 'unknown') AS region,
       count(*) AS pings, count(DISTINCT pings.truck_id) AS trucks
FROM pings
LEFT JOIN state_periods period
       ON period.truck_id = pings.truck_id AND changed_at <= event_ts AND event_ts < superseded_at
GROUP BY ALL
