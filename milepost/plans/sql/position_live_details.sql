WITH seen AS (
    SELECT * EXCLUDE (updated_at), 1 AS stage FROM truck_details
    UNION ALL
    SELECT * EXCLUDE (changed_at, superseded_at), 2
    FROM state_periods
    WHERE changed_at < TIMESTAMP '2025-11-03' AND superseded_at >= TIMESTAMP '2025-11-03'
)
SELECT truck_id, event_ts, latitude, longitude, make, model, capacity_lbs, home_depot, region, driver, stage
FROM (SELECT *, if(_ingested_at < TIMESTAMP '2025-11-03', 1, 2) AS stage FROM latest_pings)
LEFT JOIN seen USING (truck_id, stage)
