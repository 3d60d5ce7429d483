SELECT limit_minutes, count(*) FILTER (too_late) AS dropped_pings, 100 * dropped_pings / count(*) AS dropped_pct,
       count(DISTINCT truck_id) FILTER (too_late) AS trucks
FROM (
    SELECT *, _ingested_at > event_ts + to_minutes(limit_minutes) AS too_late
    FROM (SELECT *, unnest([15, 30, 60, 180, 720, 1440, 10080]) AS limit_minutes FROM pings)
)
GROUP BY limit_minutes
