-- Received records with their typed values, and the first rule that each breaks.
SELECT *,
       CASE WHEN regexp_full_match(trim(event_ts), '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN try_cast(trim(event_ts) AS TIMESTAMP)
            WHEN regexp_full_match(trim(event_ts), '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(trim(event_ts) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant,
       try_cast(trim(latitude) AS DOUBLE) AS lat,
       try_cast(trim(longitude) AS DOUBLE) AS lon,
       CASE WHEN truck_id IS NULL THEN 'missing truck_id'
            WHEN instant IS NULL THEN 'unparseable event_ts'
            WHEN lat IS NULL OR lon IS NULL THEN 'missing coordinates'
            WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'coordinates out of range' END AS reason
FROM received
