SELECT truck_id, event_ts, attribute, old ->> attribute AS shown, new ->> attribute AS on_record
FROM (
    SELECT truck_id, event_ts, to_json(stored) AS old, to_json(listed) AS new,
           unnest(['make', 'model', 'capacity_lbs', 'home_depot', 'region', 'driver']) AS attribute
    FROM stored_positions stored JOIN truck_details listed USING (truck_id)
)
WHERE shown IS DISTINCT FROM on_record
