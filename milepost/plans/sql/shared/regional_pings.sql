SELECT pings.*, coalesce(region, 'unknown') AS region,
       time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01') AS window_start
FROM pings LEFT JOIN truck_details USING (truck_id)
