SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS pings
FROM (SELECT *, count(*) FILTER (seconds > 1800) OVER (PARTITION BY truck_id ORDER BY n) AS pauses FROM steps)
GROUP BY truck_id, pauses
