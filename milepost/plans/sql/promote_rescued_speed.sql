SELECT truck_id, event_ts, _source_file, CASE WHEN isfinite(speed) THEN speed END AS speed_kph
FROM (
    SELECT *, try_cast(CASE WHEN json_valid(_rescued_data) THEN _rescued_data END ->> 'speed_kph' AS DOUBLE) AS speed
    FROM bronze_backlog
)
