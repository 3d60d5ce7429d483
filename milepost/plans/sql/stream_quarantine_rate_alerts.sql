SELECT date_trunc('hour', _ingested_at) AS hour_start, count(*) AS received, count(reason) AS quarantined,
       100 * quarantined / count(*) AS rejected_pct, 10 * quarantined > count(*) AS alert
FROM checked_backlog
GROUP BY hour_start
