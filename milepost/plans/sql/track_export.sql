SELECT truck_id, event_ts::DATE AS event_date, if(count(*) = 1, 'Point', 'LineString') AS geometry_type,
       count(*)::INT AS points, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       list([longitude, latitude] ORDER BY event_ts) AS coordinates
FROM (
    SELECT *
    FROM pings
    QUALIFY row_number() OVER (PARTITION BY truck_id, date_trunc('minute', event_ts) ORDER BY event_ts) = 1
)
GROUP BY truck_id, event_date
