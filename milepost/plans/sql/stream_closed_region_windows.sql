SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, region,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM regional_pings
WHERE window_start + INTERVAL 65 MINUTE > _ingested_at
  AND window_start + INTERVAL 65 MINUTE <= (SELECT max(_ingested_at) FROM pings)
GROUP BY window_start, region
