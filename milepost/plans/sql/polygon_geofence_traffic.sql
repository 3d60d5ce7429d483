WITH edges AS (
    SELECT fence_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM geofences
    WHERE len(outline) >= 3
      AND len(list_filter(outline, lambda p: p.latitude IS NULL OR p.longitude IS NULL)) = 0
), inside AS (
    SELECT fence_id, truck_id, event_ts
    FROM pings
    JOIN edges ON least(a.latitude, b.latitude) <= pings.latitude AND pings.latitude < greatest(a.latitude, b.latitude)
    WHERE a.longitude + (pings.latitude - a.latitude) * (b.longitude - a.longitude) / (b.latitude - a.latitude)
          > pings.longitude
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT fence_id, event_ts::DATE AS event_date, count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM inside
GROUP BY ALL
