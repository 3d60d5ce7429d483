WITH fast AS (
    SELECT *, n - row_number() OVER (PARTITION BY truck_id ORDER BY n) AS run FROM steps WHERE moving AND kph > 100
)
SELECT truck_id, min(from_ts) AS start_ts, max(event_ts) AS end_ts, sum(km) AS km, max(kph) AS max_kph, driver
FROM fast LEFT JOIN truck_details USING (truck_id)
GROUP BY truck_id, run, driver
HAVING end_ts >= start_ts + INTERVAL 120 SECOND
