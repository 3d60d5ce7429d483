SELECT truck_a, truck_b, event_ts::DATE AS event_date, count(*) AS pings,
       count(DISTINCT (floor(latitude * 100), floor(longitude * 100))) AS cells,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (
    SELECT DISTINCT a.truck_id AS truck_a, b.truck_id AS truck_b, a.event_ts, a.latitude, a.longitude
    FROM (SELECT *, epoch_us(event_ts) // 30000000 + unnest([-1, 0, 1]) AS half_minute FROM pings) a
    JOIN pings b ON a.half_minute = epoch_us(b.event_ts) // 30000000 AND a.truck_id < b.truck_id
    WHERE abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 30000000
      AND pow(sin(radians(a.latitude - b.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
          <= pow(sin(0.2 / (2 * 6371)), 2)
)
GROUP BY ALL
HAVING cells >= 5
