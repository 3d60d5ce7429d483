SELECT truck_id,
       CASE WHEN stored.truck_id IS NULL THEN 'no position'
            WHEN ping.truck_id IS NULL THEN 'no pings'
            WHEN stored.event_ts IS NULL THEN 'no time'
            WHEN stored.event_ts < ping.event_ts THEN 'behind'
            WHEN stored.event_ts > ping.event_ts THEN 'ahead'
            WHEN stored.latitude IS DISTINCT FROM ping.latitude OR stored.longitude IS DISTINCT FROM ping.longitude
            THEN 'elsewhere' END AS finding,
       stored.event_ts AS stored_ts, ping.event_ts AS latest_ts
FROM stored_positions stored FULL JOIN latest_pings ping USING (truck_id)
WHERE finding IS NOT NULL
