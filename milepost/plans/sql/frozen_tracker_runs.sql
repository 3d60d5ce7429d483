SELECT truck_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS pings, latitude, longitude,
       arg_max_null(next_ts, n) AS resumed_ts
FROM (SELECT *, n - row_number() OVER (PARTITION BY truck_id, latitude, longitude ORDER BY n) AS run FROM steps)
GROUP BY truck_id, latitude, longitude, run
HAVING count(*) >= 5 AND end_ts >= start_ts + INTERVAL 300 SECOND
