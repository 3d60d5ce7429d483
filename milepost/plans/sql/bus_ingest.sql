SELECT bus_partition, bus_offset, truck_id, instant AS event_ts, lat AS latitude, lon AS longitude, reason
FROM checked
WHERE feed = 'bus'
