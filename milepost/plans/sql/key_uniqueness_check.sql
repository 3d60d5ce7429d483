WITH copies AS (
    SELECT layer, count(*) AS copies
    FROM (
        SELECT unnest(['silver', 'appended']) AS layer, truck_id, event_ts FROM pings
        UNION ALL
        SELECT unnest(['backlog', 'appended']), truck_id, event_ts FROM clean_backlog
    )
    GROUP BY layer, truck_id, event_ts
)
SELECT layer, coalesce(sum(copies), 0)::BIGINT AS n, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_copies
FROM (SELECT unnest(['silver', 'backlog', 'appended']) AS layer) LEFT JOIN copies USING (layer)
GROUP BY layer
