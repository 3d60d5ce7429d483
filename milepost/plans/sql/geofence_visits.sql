WITH inside AS (
    SELECT fence_id, truck_id, event_ts, next_ts, pauses,
           n - row_number() OVER (PARTITION BY fence_id, truck_id ORDER BY n) AS run
    FROM (SELECT *, count(*) FILTER (seconds > 1800) OVER (PARTITION BY truck_id ORDER BY n) AS pauses FROM steps)
    JOIN valid_fences ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
)
SELECT fence_id, truck_id, min(event_ts) AS entered_ts, max(event_ts) AS last_inside_ts,
       arg_max_null(if(next_ts <= event_ts + INTERVAL 1800 SECOND, next_ts, NULL), event_ts) AS left_ts,
       count(*) AS pings, (epoch_us(last_inside_ts) - epoch_us(entered_ts)) / 1e6 AS dwell_seconds
FROM inside
GROUP BY fence_id, truck_id, run, pauses
