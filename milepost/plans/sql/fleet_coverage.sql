WITH heard AS (
    SELECT truck_id, count(*) AS sent, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM pings
    GROUP BY truck_id
)
SELECT truck_id, region, coalesce(sent, 0) AS pings, first_event_ts, last_event_ts,
       CASE WHEN truck_details.truck_id IS NULL THEN 'unlisted'
            WHEN sent IS NULL THEN 'never_seen'
            WHEN last_event_ts + INTERVAL 24 HOUR < (SELECT max(_ingested_at) FROM pings) THEN 'silent'
            ELSE 'reporting' END AS status
FROM heard FULL JOIN truck_details USING (truck_id)
