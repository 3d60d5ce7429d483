-- Each ping with the greatest event time that its truck had delivered in earlier ingest runs.
SELECT *, max(event_ts) OVER (
           PARTITION BY truck_id ORDER BY _ingested_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before
FROM pings
