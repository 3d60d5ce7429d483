-- The ping history. Here and in the other shared relations, instants become plain timestamps in UTC.
SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts, _ingested_at AT TIME ZONE 'UTC' AS _ingested_at),
       latitude BETWEEN 41.80 AND 41.95 AND longitude BETWEEN -87.75 AND -87.55 AS in_geofence
FROM ping_history
