SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts, updated_at AT TIME ZONE 'UTC' AS updated_at),
       latitude BETWEEN 41.80 AND 41.95 AND longitude BETWEEN -87.75 AND -87.55 AS in_geofence
FROM position_store
