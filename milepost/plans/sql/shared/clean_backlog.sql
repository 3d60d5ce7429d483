SELECT truck_id, instant AS event_ts, lat AS latitude, lon AS longitude, _source_file, _ingested_at
FROM checked_backlog
WHERE reason IS NULL
