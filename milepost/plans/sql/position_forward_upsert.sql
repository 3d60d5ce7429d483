WITH written AS (
    SELECT truck_id, ping.event_ts, ping.latitude, ping.longitude, listed.* EXCLUDE (truck_id, updated_at),
           if(stored.truck_id IS NULL, 'inserted', 'advanced') AS action
    FROM latest_pings ping
    LEFT JOIN truck_details listed USING (truck_id)
    LEFT JOIN stored_positions stored USING (truck_id)
    WHERE stored.truck_id IS NULL OR ping.event_ts > stored.event_ts
)
SELECT * FROM written
UNION ALL
SELECT * EXCLUDE (updated_at, in_geofence), 'kept' FROM stored_positions ANTI JOIN written USING (truck_id)
