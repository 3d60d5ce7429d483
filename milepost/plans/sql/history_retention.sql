SELECT truck_id, max(event_ts) AS event_ts, arg_max(latitude, event_ts) AS latitude,
       arg_max(longitude, event_ts) AS longitude, count(*) AS stands_for
FROM pings
GROUP BY truck_id, if(event_ts < TIMESTAMP '2025-11-02', time_bucket(INTERVAL 15 MINUTE, event_ts), event_ts)
