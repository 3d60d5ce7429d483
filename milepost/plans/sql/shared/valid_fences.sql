SELECT * FROM geofences WHERE lat_min < lat_max AND lon_min < lon_max
