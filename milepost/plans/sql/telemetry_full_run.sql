SELECT truck_id, instant AS event_ts, lat AS latitude, lon AS longitude,
       make, model, capacity_lbs, home_depot, region, driver,
       lat BETWEEN 41.80 AND 41.95 AND lon BETWEEN -87.75 AND -87.55 AS in_geofence
FROM checked_landing LEFT JOIN updated_details USING (truck_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY instant DESC, lat, lon) = 1
