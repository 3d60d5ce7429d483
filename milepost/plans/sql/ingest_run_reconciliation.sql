WITH runs AS (
    SELECT received._ingested_at, count(DISTINCT received._source_file) AS files, count(*) AS bronze_rows,
           count(reason) AS quarantined, count(pings.truck_id) FILTER (reason IS NULL) AS already_stored
    FROM checked_backlog received
    LEFT JOIN pings ON pings.truck_id = received.truck_id AND pings.event_ts = received.instant
    GROUP BY ALL
)
SELECT _ingested_at, files, bronze_rows, quarantined, coalesce(added, 0) AS inserted, already_stored,
       bronze_rows - quarantined - inserted - already_stored AS duplicates
FROM runs LEFT JOIN (SELECT _ingested_at, count(*) AS added FROM new_pings GROUP BY ALL) USING (_ingested_at)
