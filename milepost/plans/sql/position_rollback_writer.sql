WITH written AS (
    SELECT truck_id, ping.event_ts, ping.latitude, ping.longitude, listed.driver,
           stored.in_geofence AS flag_after_rollback, ping.in_geofence
    FROM latest_pings ping
    LEFT JOIN truck_details listed USING (truck_id)
    LEFT JOIN stored_positions stored USING (truck_id)
    WHERE stored.truck_id IS NULL OR ping.event_ts > stored.event_ts
)
SELECT *, flag_after_rollback IS DISTINCT FROM in_geofence AS repaired
FROM (
    SELECT * FROM written
    UNION ALL
    SELECT truck_id, event_ts, latitude, longitude, driver, in_geofence, in_geofence
    FROM stored_positions ANTI JOIN written USING (truck_id)
)
