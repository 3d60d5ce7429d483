SELECT CASE grouping(region, home_depot) WHEN 0 THEN 'depot' WHEN 1 THEN 'region' ELSE 'fleet' END AS grain,
       region, home_depot, count(*) AS trucks, count(hours) AS active_trucks,
       coalesce(sum(hours), 0)::BIGINT AS active_hours,
       coalesce(sum(capacity), 0)::BIGINT AS capacity_lbs,
       coalesce(sum(capacity) FILTER (hours IS NULL), 0)::BIGINT AS idle_capacity_lbs
FROM (
    SELECT coalesce(region, 'unknown') AS region, coalesce(home_depot, 'unknown') AS home_depot,
           capacity_lbs AS capacity, hours
    FROM truck_details
    LEFT JOIN (SELECT truck_id, count(DISTINCT date_trunc('hour', event_ts)) AS hours FROM pings GROUP BY ALL)
        USING (truck_id)
)
GROUP BY ROLLUP (region, home_depot)
