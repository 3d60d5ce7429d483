SELECT window_minutes, count(*) AS region_windows, sum(pings)::BIGINT AS pings_in_gold,
       sum(trucks)::BIGINT AS truck_windows, (SELECT count(*) FROM ping_history) AS rows_in_silver
FROM (
    SELECT window_minutes, count(*) AS pings, count(DISTINCT truck_id) AS trucks
    FROM (SELECT *, unnest([5, 7, 10, 1440]) AS window_minutes FROM regional_pings)
    GROUP BY window_minutes, region, time_bucket(to_minutes(window_minutes), event_ts, TIMESTAMP '1970-01-01')
)
GROUP BY window_minutes
