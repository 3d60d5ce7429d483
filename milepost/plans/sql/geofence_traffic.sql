SELECT fence_id, count(truck_id) AS pings, count(DISTINCT truck_id) AS trucks,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM valid_fences LEFT JOIN pings ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
GROUP BY fence_id
