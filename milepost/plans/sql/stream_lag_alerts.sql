SELECT _ingested_at, count(*) AS pings, count(*) FILTER (lag > 1800) AS delayed,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds, 4 * delayed > count(*) AS alert
FROM (SELECT _ingested_at, (epoch_us(_ingested_at) - epoch_us(event_ts)) / 1e6 AS lag FROM pings)
GROUP BY _ingested_at
