WITH repaired AS (
    SELECT truck_id,
           if(regexp_full_match(trim(event_ts), '\d{13}'), epoch_ms(try_cast(event_ts AS BIGINT)), instant) AS event_ts,
           try_cast(regexp_replace(trim(latitude), '^(-?\d+),(\d+)$', '\1.\2') AS DOUBLE) AS latitude,
           try_cast(regexp_replace(trim(longitude), '^(-?\d+),(\d+)$', '\1.\2') AS DOUBLE) AS longitude
    FROM checked_backlog
    WHERE reason IS NOT NULL
), known AS (
    SELECT truck_id, event_ts FROM pings
    UNION
    SELECT truck_id, event_ts FROM clean_backlog
)
SELECT repaired.*, count(*) AS copies, known.truck_id IS NOT NULL AS already_known
FROM repaired LEFT JOIN known USING (truck_id, event_ts)
WHERE repaired.truck_id IS NOT NULL AND repaired.event_ts IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
