SELECT truck_id, latitude, longitude, event_ts, _rescued_data, _source_file, _ingested_at, reason
FROM checked_backlog
WHERE reason IS NOT NULL
