WITH ticks AS (
    SELECT *, date_trunc('minute', from_ts) + to_minutes(unnest(range(1, 12))) AS tick_ts
    FROM steps
    WHERE seconds <= 600
)
SELECT truck_id, event_ts AS tick_ts, latitude, longitude, false AS interpolated
FROM pings
WHERE event_ts = date_trunc('minute', event_ts)
UNION ALL
SELECT truck_id, tick_ts, from_latitude + (latitude - from_latitude) * part,
       from_longitude + (longitude - from_longitude) * part, true
FROM (SELECT *, (epoch_us(tick_ts) - epoch_us(from_ts)) / 1e6 / seconds AS part FROM ticks)
WHERE tick_ts < event_ts
