SELECT truck_id, event_ts, latitude, longitude, rollovers, event_ts + to_weeks(1024 * rollovers) AS corrected_ts
FROM (SELECT *, unnest(range(1, date_diff('year', event_ts, _ingested_at)))::INT AS rollovers FROM pings)
WHERE corrected_ts BETWEEN _ingested_at - INTERVAL 30 DAY AND _ingested_at + INTERVAL 30 DAY
