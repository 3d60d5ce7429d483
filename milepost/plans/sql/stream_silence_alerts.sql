SELECT truck_id, _ingested_at AS last_heard_at, _ingested_at + INTERVAL 2 HOUR AS due_at,
       lead(_ingested_at) OVER (PARTITION BY truck_id ORDER BY _ingested_at) AS resumed_at
FROM (SELECT DISTINCT truck_id, _ingested_at FROM pings)
QUALIFY due_at < coalesce(resumed_at, (SELECT max(_ingested_at) FROM pings))
