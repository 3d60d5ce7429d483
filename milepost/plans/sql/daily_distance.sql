SELECT truck_id, event_ts::DATE AS event_date, count(*) AS pings, coalesce(sum(km) FILTER (moving), 0) AS km,
       coalesce(sum(seconds) FILTER (moving), 0) AS moving_seconds, max(kph) FILTER (moving) AS max_kph
FROM steps
GROUP BY truck_id, event_date
