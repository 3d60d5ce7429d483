SELECT bus_partition, min(bus_offset) AS first_offset, max(bus_offset) AS last_offset, count(*) AS records,
       sum(deliveries - 1)::BIGINT AS redelivered, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing, max(gap) AS largest_gap
FROM (
    SELECT bus_partition, bus_offset, count(*) AS deliveries,
           coalesce(bus_offset - lag(bus_offset) OVER (PARTITION BY bus_partition ORDER BY bus_offset) - 1, 0) AS gap
    FROM bus_records
    GROUP BY bus_partition, bus_offset
)
GROUP BY bus_partition
