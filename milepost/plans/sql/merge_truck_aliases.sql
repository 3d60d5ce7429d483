WITH forms AS (
    SELECT truck_id, bool_or(listed) AS listed,
           translate(trim(truck_id, ' '), 'abcdefghijklmnopqrstuvwxyz‐‑‒–—―', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ------') AS plain
    FROM (SELECT truck_id, true AS listed FROM truck_details UNION SELECT truck_id, false FROM pings)
    GROUP BY truck_id
), aliases AS (
    SELECT odd.truck_id AS spelling, min(known.truck_id) AS listed_id
    FROM forms odd JOIN forms known USING (plain)
    WHERE known.listed AND NOT odd.listed AND plain != ''
    GROUP BY ALL
    HAVING count(*) = 1
), renamed AS (
    SELECT spelling, coalesce(listed_id, truck_id) AS true_id, event_ts, latitude, longitude,
           row_number() OVER (PARTITION BY true_id, event_ts ORDER BY spelling NULLS FIRST) = 1 AS survives
    FROM pings LEFT JOIN aliases ON truck_id = spelling
), newest AS (
    SELECT * FROM renamed WHERE survives QUALIFY row_number() OVER (PARTITION BY true_id ORDER BY event_ts DESC) = 1
)
SELECT renamed.spelling AS "alias", truck_id,
       count(*) FILTER (renamed.survives) AS moved, count(*) FILTER (NOT renamed.survives) AS dropped,
       newest.event_ts, newest.latitude, newest.longitude, region
FROM renamed JOIN newest USING (true_id) JOIN truck_details ON truck_id = true_id
WHERE renamed.spelling IS NOT NULL
GROUP BY ALL
