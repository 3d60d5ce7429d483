WITH sites AS (
    SELECT fence_id, (lat_min + lat_max) / 2 AS latitude, (lon_min + lon_max) / 2 AS longitude
    FROM valid_fences
    WHERE kind = 'customer'
), options AS (
    SELECT fence_id, truck_id, event_ts,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
           )) AS km
    FROM latest_pings a
    JOIN truck_details USING (truck_id)
    JOIN sites b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE capacity_lbs >= 20000
)
SELECT fence_id, (row_number() OVER (PARTITION BY fence_id ORDER BY km, truck_id))::INT AS choice,
       truck_id, km, event_ts
FROM options
WHERE km <= 25
QUALIFY choice <= 3
