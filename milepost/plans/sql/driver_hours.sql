SELECT driver, (from_ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')::DATE AS local_date,
       count(DISTINCT steps.truck_id) AS trucks, sum(seconds) / 3600 AS driving_hours,
       min(from_ts) AS first_ts, max(event_ts) AS last_ts
FROM steps
JOIN state_periods period ON period.truck_id = steps.truck_id AND changed_at <= from_ts AND from_ts < superseded_at
WHERE moving AND driver IS NOT NULL
GROUP BY driver, local_date
