SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
       floor(longitude * cells_per_degree)::INT AS cell_x,
       count(*) AS pings, count(DISTINCT truck_id) AS trucks, max(event_ts) AS last_ts
FROM (SELECT *, unnest([1, 10, 100, 1000]) AS cells_per_degree FROM pings)
GROUP BY ALL
