SELECT _source_file, min(_ingested_at) AS first_ingested_at, count(*) AS received, count(reason) AS quarantined,
       count(_rescued_data) AS rescued, count(DISTINCT truck_id) AS trucks,
       min(instant) FILTER (reason IS NULL) AS first_event_ts, max(instant) FILTER (reason IS NULL) AS last_event_ts
FROM checked_backlog
GROUP BY _source_file
