SELECT truck_id, count(*) AS bronze_rows, count(reason) AS quarantined,
       count(DISTINCT instant) FILTER (reason IS NULL) AS silver_rows,
       bronze_rows - quarantined - silver_rows AS duplicates,
       max(instant) FILTER (reason IS NULL) AS last_event_ts,
       max(region) FILTER (reason IS NULL) AS region
FROM checked_landing LEFT JOIN updated_details USING (truck_id)
GROUP BY truck_id
