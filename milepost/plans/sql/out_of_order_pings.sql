SELECT truck_id, count(*) AS pings, count(*) FILTER (behind > 0) AS overtaken,
       count(*) FILTER (behind > 3600) AS over_one_hour, max(behind) FILTER (behind > 0) AS max_behind_seconds
FROM (SELECT truck_id, (epoch_us(newest_before) - epoch_us(event_ts)) / 1e6 AS behind FROM arrivals)
GROUP BY truck_id
