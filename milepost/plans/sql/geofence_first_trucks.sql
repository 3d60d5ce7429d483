SELECT (row_number() OVER (ORDER BY in_geofence DESC NULLS LAST, truck_id))::INT AS row_no,
       truck_id, driver, region, home_depot, event_ts, in_geofence,
       count(*) OVER (PARTITION BY in_geofence) AS trucks_with_flag
FROM stored_positions
QUALIFY row_no <= 8
