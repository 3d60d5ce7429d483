WITH still AS (
    SELECT *, n - row_number() OVER (PARTITION BY truck_id ORDER BY n) AS run
    FROM steps
    WHERE seconds <= 600 AND kph < 5
), stops AS (
    SELECT truck_id, min(from_ts) AS start_ts, max(event_ts) AS end_ts, count(*) + 1 AS pings,
           arg_min(from_latitude, n) AS latitude, arg_min(from_longitude, n) AS longitude
    FROM still
    GROUP BY truck_id, run
    HAVING end_ts >= start_ts + INTERVAL 300 SECOND
)
SELECT stops.*, min(fence_id) AS fence_id
FROM stops
LEFT JOIN (SELECT * FROM valid_fences WHERE kind IN ('customer', 'yard'))
       ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
GROUP BY ALL
