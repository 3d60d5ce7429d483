SELECT *
FROM pings
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1
