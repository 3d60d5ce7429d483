WITH remaining AS (
    SELECT truck_id, event_ts
    FROM pings
    WHERE NOT (_ingested_at >= TIMESTAMP '2025-11-04 14:00' AND _ingested_at < TIMESTAMP '2025-11-04 20:00')
), silver AS (
    SELECT 1 AS stage, truck_id, event_ts FROM pings
    UNION SELECT unnest([2, 3]), * FROM remaining
    UNION SELECT 3, truck_id, event_ts FROM clean_backlog
), placed AS (
    SELECT * FROM silver LEFT JOIN truck_details USING (truck_id)
)
SELECT stage, 'silver' AS layer, event_ts::DATE::VARCHAR AS label, count(*) AS n, NULL AS pings, max(event_ts) AS last_ts
FROM silver GROUP BY ALL
UNION ALL
SELECT stage, 'positions', region, count(DISTINCT truck_id), NULL, max(event_ts) FROM placed GROUP BY ALL
UNION ALL
SELECT stage, 'windows', coalesce(region, 'unknown'),
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_ts, TIMESTAMP '1970-01-01')), count(*), NULL
FROM placed GROUP BY ALL
UNION ALL
SELECT stage, 'details', region, count(*), NULL, NULL FROM truck_details, unnest([1, 2, 3]) stages(stage) GROUP BY ALL
UNION ALL
SELECT 3, 'bronze', NULL, count(*), NULL, NULL FROM bronze_backlog HAVING count(*) > 0
UNION ALL
SELECT 3, 'quarantine', reason, count(*), NULL, NULL FROM checked_backlog WHERE reason IS NOT NULL GROUP BY ALL
