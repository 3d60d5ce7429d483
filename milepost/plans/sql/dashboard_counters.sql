SELECT count(*) AS trucks, count(*) FILTER (in_geofence) AS in_geofence,
       count(*) FILTER (NOT in_geofence) AS outside_geofence
FROM latest_pings
