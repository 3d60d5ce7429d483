-- The endless line through a step enters and leaves an outline in turn. A place on it is 0 to 1 within the step.
WITH areas AS (
    SELECT fence_id, outline,
           list_transform(outline, lambda p: p.latitude) AS ys, list_transform(outline, lambda p: p.longitude) AS xs,
           list_min(ys) AS south, list_max(ys) AS north, list_min(xs) AS west, list_max(xs) AS east
    FROM geofences
    WHERE kind IN ('territory', 'zone') AND len(outline) >= 3
      AND len(list_filter(outline, lambda p: p.latitude IS NULL OR p.longitude IS NULL)) = 0
), edges AS (
    SELECT fence_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b FROM areas
), near AS MATERIALIZED (
    SELECT fence_id, truck_id, event_ts, km, seconds, from_latitude AS y, from_longitude AS x,
           latitude - from_latitude AS dy, longitude - from_longitude AS dx
    FROM steps
    JOIN areas ON greatest(latitude, from_latitude) >= south AND least(latitude, from_latitude) <= north
              AND greatest(longitude, from_longitude) >= west AND least(longitude, from_longitude) <= east
    WHERE moving
), crossings AS (
    SELECT near.*, greatest(0, least(1,
               ((a.longitude - x) * (b.latitude - a.latitude) - (a.latitude - y) * (b.longitude - a.longitude))
               / (dx * (b.latitude - a.latitude) - dy * (b.longitude - a.longitude))
           )) AS place
    FROM near JOIN edges USING (fence_id)
    WHERE (dx * (a.latitude - y) > dy * (a.longitude - x)) != (dx * (b.latitude - y) > dy * (b.longitude - x))
), shares AS (
    SELECT *, place * if(row_number() OVER (PARTITION BY fence_id, truck_id, event_ts ORDER BY place) % 2 = 0, 1, -1)
              AS part
    FROM crossings
)
SELECT fence_id, truck_id, event_ts::DATE AS event_date, sum(km * part) AS km, sum(seconds * part) AS moving_seconds
FROM shares
GROUP BY ALL
HAVING sum(shares.km * part) >= 0.001
