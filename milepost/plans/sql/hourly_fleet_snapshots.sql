SELECT snapshot_ts, truck_id, event_ts, latitude, longitude, in_geofence
FROM (SELECT *, date_trunc('hour', event_ts) + to_hours(unnest(range(7))) AS snapshot_ts FROM pings)
WHERE event_ts <= snapshot_ts AND snapshot_ts < event_ts + INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY truck_id, snapshot_ts ORDER BY event_ts DESC) = 1
