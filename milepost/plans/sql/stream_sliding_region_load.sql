SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, region, count(*) AS pings,
       count(DISTINCT truck_id) AS trucks, count(DISTINCT truck_id) FILTER (in_geofence) AS trucks_in_geofence
FROM (SELECT * REPLACE (window_start - to_minutes(unnest([0, 5, 10])) AS window_start) FROM regional_pings)
GROUP BY window_start, region
