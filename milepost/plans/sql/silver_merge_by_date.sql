SELECT event_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS inserted,
       count(*) AS rows_after, count(DISTINCT truck_id) AS trucks,
       event_date IN (SELECT event_ts::DATE FROM clean_backlog) AS touched
FROM (
    SELECT truck_id, event_ts::DATE AS event_date, false AS is_new FROM pings
    UNION ALL
    SELECT truck_id, event_ts::DATE, true FROM new_pings
)
GROUP BY event_date
