SELECT floor(start_latitude * 10)::INT AS from_y, floor(start_longitude * 10)::INT AS from_x,
       floor(end_latitude * 10)::INT AS to_y, floor(end_longitude * 10)::INT AS to_x,
       count(*) AS trips, count(DISTINCT truck_id) AS trucks, avg(km) AS mean_km,
       median((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS median_seconds
FROM trips
GROUP BY ALL
