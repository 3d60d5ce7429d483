-- The first copy of each clean ping that the history lacks.
SELECT *
FROM clean_backlog ANTI JOIN pings USING (truck_id, event_ts)
QUALIFY row_number() OVER (PARTITION BY truck_id, event_ts ORDER BY _ingested_at, latitude, longitude, _source_file) = 1
