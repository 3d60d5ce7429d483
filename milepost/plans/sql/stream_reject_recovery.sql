SELECT lost.truck_id, lost.instant AS lost_ts, min(clean.event_ts) AS recovered_ts,
       count(DISTINCT clean.event_ts) AS clean_pings
FROM checked_backlog lost
LEFT JOIN clean_backlog clean
       ON clean.truck_id = lost.truck_id
      AND clean.event_ts > lost.instant AND clean.event_ts <= lost.instant + INTERVAL 600 SECOND
WHERE reason IN ('missing coordinates', 'coordinates out of range')
GROUP BY ALL
