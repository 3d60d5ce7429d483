WITH RECURSIVE links (truck_id, partner) AS (
    SELECT truck_a, truck_b FROM convoy_days
    UNION
    SELECT truck_b, truck_a FROM convoy_days
), reached (truck_id, other) AS (
    SELECT truck_id, truck_id FROM links
    UNION
    SELECT reached.truck_id, partner FROM reached JOIN links ON links.truck_id = other
)
SELECT truck_id, min(other) AS group_id, count(*) AS group_size, partners
FROM reached JOIN (SELECT truck_id, count(*) AS partners FROM links GROUP BY ALL) USING (truck_id)
GROUP BY ALL
