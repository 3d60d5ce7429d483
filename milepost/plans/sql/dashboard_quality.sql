SELECT count(DISTINCT (truck_id, instant)) FILTER (reason IS NULL) AS clean, count(reason) AS quarantined,
       floor(1000 * quarantined / nullif(clean + quarantined, 0) + 0.5) / 10 AS quarantine_pct
FROM checked_backlog
