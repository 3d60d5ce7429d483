SELECT 10 AS window_minutes,
       time_bucket(INTERVAL 10 MINUTE, event_ts) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS window_start_et,
       region, count(*) AS pings
FROM regional_pings
GROUP BY ALL
