SELECT 5 AS window_minutes, window_start, window_start + INTERVAL 5 MINUTE AS window_end, region,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM regional_pings
GROUP BY window_start, region
