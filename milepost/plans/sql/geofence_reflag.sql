SELECT *, was_in_geofence IS DISTINCT FROM in_geofence AS reflagged
FROM (
    SELECT truck_id, latitude, longitude, in_geofence AS was_in_geofence,
           latitude BETWEEN 41.85 AND 42.00 AND longitude BETWEEN -87.70 AND -87.60 AS in_geofence
    FROM stored_positions
)
