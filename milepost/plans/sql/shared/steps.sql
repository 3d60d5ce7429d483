-- Each ping with the step that leads to it; n numbers a truck's pings.
SELECT *,
       2 * 6371 * asin(sqrt(
           pow(sin(radians(latitude - from_latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(from_latitude)) * pow(sin(radians(longitude - from_longitude) / 2), 2)
       )) AS km,
       (epoch_us(event_ts) - epoch_us(from_ts)) / 1e6 AS seconds,
       km / seconds * 3600 AS kph,
       seconds <= 600 AND kph BETWEEN 5 AND 200 AS moving
FROM (
    SELECT *, row_number() OVER track AS n, lag(event_ts) OVER track AS from_ts,
           lag(latitude) OVER track AS from_latitude, lag(longitude) OVER track AS from_longitude,
           lead(event_ts) OVER track AS next_ts
    FROM pings
    WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts)
)
