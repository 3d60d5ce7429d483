SELECT truck_id, event_ts, latitude, longitude, make, model, capacity_lbs, home_depot, region, driver, in_geofence
FROM latest_pings LEFT JOIN truck_details USING (truck_id)
