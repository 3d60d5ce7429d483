SELECT truck_id, event_ts, count(*) AS copies, count(DISTINCT (latitude, longitude)) AS positions,
       max(latitude) - min(latitude) AS latitude_spread, max(longitude) - min(longitude) AS longitude_spread,
       bool_or(is_stored) AS in_silver
FROM (
    SELECT truck_id, event_ts, latitude, longitude, true AS is_stored FROM pings
    UNION ALL
    SELECT truck_id, event_ts, latitude, longitude, false FROM clean_backlog
)
GROUP BY truck_id, event_ts
HAVING positions > 1
