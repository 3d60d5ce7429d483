SELECT truck_id, min(from_ts) AS start_ts, max(event_ts) AS end_ts,
       arg_min(from_latitude, n) AS start_latitude, arg_min(from_longitude, n) AS start_longitude,
       arg_max(latitude, n) AS end_latitude, arg_max(longitude, n) AS end_longitude,
       count(*) + 1 AS pings, sum(km) AS km
FROM (SELECT *, n - row_number() OVER (PARTITION BY truck_id ORDER BY n) AS run FROM steps WHERE moving)
GROUP BY truck_id, run
HAVING sum(km) >= 1
