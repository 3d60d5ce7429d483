-- The four fields of every record as text, from each of the three feeds.
SELECT 'backlog' AS feed, * REPLACE (_ingested_at AT TIME ZONE 'UTC' AS _ingested_at)
FROM bronze_backlog
UNION ALL BY NAME
SELECT * EXCLUDE (body, ping), ping ->> 'truck_id' AS truck_id, ping ->> 'event_ts' AS event_ts,
       ping ->> 'latitude' AS latitude, ping ->> 'longitude' AS longitude
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS ping
    FROM (
        SELECT 'landing' AS feed, raw_line AS body, source_file AS _source_file,
               min(landed_at AT TIME ZONE 'UTC') OVER (PARTITION BY source_file) AS landed_at
        FROM landing_lines
        QUALIFY regexp_matches(raw_line, '\S')
        UNION ALL BY NAME
        SELECT DISTINCT 'bus' AS feed, try(decode(payload)) AS body, bus_partition, bus_offset
        FROM bus_records
        WHERE payload IS NOT NULL
    )
)
