WITH counted AS (
    SELECT region, date_trunc('hour', event_ts) AS hour_start, count(*) AS pings
    FROM regional_pings
    WHERE event_ts >= TIMESTAMP '2025-10-29' AND event_ts < TIMESTAMP '2025-11-05'
    GROUP BY ALL
), hours AS (
    SELECT region, unnest(range(TIMESTAMP '2025-10-29', TIMESTAMP '2025-11-05', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT region FROM counted)
), levels AS (
    SELECT region, hour_start, coalesce(counted.pings, 0) AS pings,
           quantile_disc(coalesce(counted.pings, 0), 0.5) OVER (PARTITION BY region, hour(hour_start)) AS usual
    FROM hours LEFT JOIN counted USING (region, hour_start)
)
SELECT *, quantile_disc(abs(pings - usual), 0.5) OVER (PARTITION BY region, hour(hour_start)) AS spread,
       CASE WHEN pings - usual > 5 * greatest(spread, 1) THEN 'surge'
            WHEN usual - pings > 5 * greatest(spread, 1) THEN 'drop'
            ELSE 'normal' END AS verdict
FROM levels
