WITH runs (run, landed_before) AS (
    VALUES (1, TIMESTAMP '-infinity'), (2, TIMESTAMP '2025-11-07 14:00'),
           (3, TIMESTAMP 'infinity'), (4, TIMESTAMP 'infinity')
), counts AS (
    SELECT run,
           count(DISTINCT _source_file) AS landing_files,
           count(feed) AS bronze,
           count(DISTINCT (truck_id, instant)) FILTER (is_clean) AS silver,
           count(reason) AS quarantine,
           count(DISTINCT truck_id) FILTER (is_clean) AS positions,
           count(DISTINCT (time_bucket(INTERVAL 5 MINUTE, instant), coalesce(region, 'unknown')))
               FILTER (is_clean) AS region_windows,
           (SELECT count(*) FROM updated_details) AS truck_details
    FROM runs
    LEFT JOIN (SELECT *, reason IS NULL AS is_clean FROM checked_landing) ON landed_at < landed_before
    LEFT JOIN updated_details USING (truck_id)
    GROUP BY run
)
SELECT * FROM counts UNPIVOT (n FOR layer IN (COLUMNS(* EXCLUDE (run))))
