WITH delayed AS (
    SELECT window_start
    FROM regional_pings
    WHERE _ingested_at >= TIMESTAMP '2025-10-31 14:00' AND _ingested_at < TIMESTAMP '2025-10-31 15:00'
), marked AS (
    SELECT *, coalesce(window_start BETWEEN (SELECT min(window_start) FROM delayed)
                                        AND (SELECT max(window_start) FROM delayed), false) AS recounted
    FROM regional_pings
)
SELECT window_start, if(recounted, coalesce(moved.region, 'unknown'), marked.region) AS region,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks, recounted
FROM marked LEFT JOIN updated_details moved USING (truck_id)
GROUP BY ALL
