SELECT truck_id, first(depot ORDER BY km, depot) AS nearest_depot, min(km) AS nearest_km, home_depot,
       min(km) FILTER (depot = home_depot) AS home_km
FROM (
    SELECT truck_id, depot,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
           )) AS km
    FROM latest_pings a LEFT JOIN depots b ON b.latitude IS NOT NULL AND b.longitude IS NOT NULL
)
LEFT JOIN truck_details USING (truck_id)
GROUP BY truck_id, home_depot
