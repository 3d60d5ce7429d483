SELECT truck_id, event_ts, latitude, longitude,
       CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_position'
            WHEN km > 1 AND kph > 200 AND lead(km > 1 AND kph > 200) OVER track THEN 'spike' END AS kind,
       km AS km_before, lead(km) OVER track AS km_after
FROM steps
WINDOW track AS (PARTITION BY truck_id ORDER BY n)
QUALIFY kind IS NOT NULL
