SELECT row_number() OVER (ORDER BY region NULLS FIRST, truck_id) AS row_no,
       truck_id, driver, region, home_depot, make, model,
       event_ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS last_ping_et, latitude, longitude, in_geofence
FROM latest_pings LEFT JOIN truck_details USING (truck_id)
