SELECT truck_id, event_ts, latitude, longitude, if(in_geofence, 'enter', 'exit') AS crossing,
       lag(event_ts) OVER track AS previous_ts
FROM arrivals
WHERE newest_before IS NULL OR newest_before < event_ts
WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts)
QUALIFY in_geofence != lag(in_geofence) OVER track
